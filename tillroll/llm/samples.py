"""Bounded samples of labelled texts, drawn by document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

STEPS = 1 << 30


def draw_texts(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[DataFrame, dict[int, int]]:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``sample`` documents of each label, or of all
    if there are fewer, and how many rows have each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and label. A hash of the doc_id alone decides, so
    the sample is the same every time. It is drawn from the ids, which then go to all workers,
    and only its own texts leave the scan. Rows without id, label or text are left out; if an id
    has both labels, 1 counts."""
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("label").cast("int")).alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(STEPS))
    wanted = F.lit(False)
    for label, size in sizes.items():
        wanted = wanted | ((F.col("label") == label) & (draw < min(STEPS, STEPS * sample // size)))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    return cut_lineage(texts.join(F.broadcast(known.where(wanted)), "doc_id")), sizes
