"""The split of the gap between study and warehouse sales adds up to the series that both show."""

from __future__ import annotations

import pytest

from tillroll.plans import analysis, study, warehouse


@pytest.mark.parametrize("rows", ["tables_dir", "odd_dir"])
def test_gap_between_study_and_warehouse_adds_up(spark, request, rows):
    folder = request.getfixturevalue(rows)
    days = {r.Date: r for r in analysis.reconcile_study_sales_job(spark, folder).collect()}
    for r in days.values():
        left = r.StudySales - r.RejectedSales - r.NoCategorySales - r.ReplayedSales
        assert left + r.BackfillSales + r.RoundingDiff == r.WarehouseSales
    shown = {r.Date: r.Sales for r in study.company_daily_sales_job(spark, folder).collect()}
    assert {d: r.StudySales for d, r in days.items() if d in shown} == shown
    assert not any(r.StudySales for d, r in days.items() if d not in shown)
    stored = warehouse.load_facts_job(spark, folder).where("DateKey IS NOT NULL").groupBy("DateKey").sum("Sales").collect()
    found = {int(f"{d:%Y%m%d}"): r.WarehouseSales for d, r in days.items()}
    assert all(found[key] == (total or 0) for key, total in stored)
    assert sum(found.values()) == sum(total or 0 for _, total in stored)
