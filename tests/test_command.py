"""The load command: exit codes, run log, and tables that a failed load leaves alone."""

from __future__ import annotations

import pytest
from tillroll.plans import warehouse
from tillroll.plans.store import Warehouse
from tillroll.schemas import WAREHOUSE_TABLES
from tillroll.sources.tables import read_inputs


def counts(spark, root: str) -> dict[str, int]:
    return {r.TableName: r.RowCount for r in Warehouse(spark, root).row_counts(list(WAREHOUSE_TABLES)).collect()}


def test_a_load_stopped_half_way_changes_no_table(spark, tables_dir, scratch, monkeypatch):
    root, inputs = f"{scratch}/warehouse", read_inputs(spark, tables_dir)

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "refresh_summaries", fail)  # facts and dimensions are written by then
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.load_warehouse(spark, inputs, root)
    assert set(counts(spark, root).values()) == {0}
    loaded = warehouse.load_warehouse(spark, inputs, root).count()
    assert counts(spark, root)["fact_sales"] == loaded > 0
