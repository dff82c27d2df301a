"""Text quality by compression: a text that a dictionary of good text compresses better than
a dictionary of bad text is likely good.

Two zstandard dictionaries are built from passages of labelled documents. Every text is
compressed with both, passage by passage so that a long one does not become its own
dictionary. The difference of the two sizes over their sum, for the whole text and for its
worst passage, and how far it compresses at all (repeated words do with either dictionary)
become a probability by a logistic curve fitted on other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import slices
from tillroll.llm.samples import draw_texts
from tillroll.session import cut_lineage, ship_library

PASSAGE = 2_000  # bytes compressed at once


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slopes: list[float]
    intercept: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Probability that each text is good. Empty and null texts get the score of three
        zeros."""
        weights = F.array(*map(F.lit, self.slopes))
        measures = F.transform(compressed_sizes(spark, text, self.good, self.bad), lambda x, i: x * F.get(weights, i))
        return 1 / (1 + F.exp(-F.aggregate(measures, F.lit(self.intercept), lambda a, b: a + b)))


def compressed_sizes(spark: SparkSession, text: Column | str, good: bytes, bad: bytes) -> Column:
    """Three numbers, all 0 for an empty text: (size with the bad dictionary - size with the
    good one) / their sum for the whole text, the same for the passage where it is least,
    and the logarithm of the bytes that one compressed byte stands for."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast((good, bad))  # two dictionaries of fixed size

    @F.arrow_udf("array<double>")
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            zstandard.ZstdCompressor(level=3, dict_data=_dictionary(d), write_content_size=False, write_dict_id=False)
            for d in shared.value
        ]
        for texts in batches:
            out = []
            for data, offsets in slices(texts):
                raw = data.tobytes()
                for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    sizes, least = [0, 0], 1.0
                    for at in range(start, stop, PASSAGE):
                        passage = raw[at : min(at + PASSAGE, stop)]
                        own = [len(c.compress(passage)) for c in compressors]
                        sizes = [a + b for a, b in zip(sizes, own)]
                        least = min(least, (own[1] - own[0]) / sum(own))
                    if start == stop:
                        out.append([0.0, 0.0, 0.0])
                    else:
                        out.append([(sizes[1] - sizes[0]) / sum(sizes), least, log(2 * (stop - start) / sum(sizes))])
            yield pa.array(out, pa.list_(pa.float64()))

    return compare(text)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def train(docs: DataFrame, labels: DataFrame, sample: int = 4_000, dictionary_bytes: int = 110_000) -> QualityModel:
    """Fit dictionaries and curve on ``docs`` (doc_id, text) and ``labels`` (doc_id, label 1 or 0).

    About ``sample`` documents of each label are used for the dictionaries, one passage
    of each, and as many others for the curve; which ones depends on their doc_id alone.
    Rows without text or label are left out. If only one label occurs, every text scores as
    that label's share of the rows, which is 0 or 1; without any rows, 0.5."""
    spark = docs.sparkSession
    drawn, counts = draw_texts(docs, labels, 2 * sample)
    for_curve = F.xxhash64("doc_id") % 2 == 0

    def dictionary(label: int) -> bytes:
        middle = F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - PASSAGE // 4)
        own = drawn.where(~for_curve & (F.col("label") == label))
        rows = own.select(F.xxhash64("doc_id", "text").alias("order"), F.substring("text", middle, F.lit(PASSAGE // 2)).alias("passage")).collect()
        return spread([r.passage.encode() for r in sorted(rows)], dictionary_bytes)

    good, bad = dictionary(1), dictionary(0)
    curve = drawn.where(for_curve)
    shares = curve.groupBy("label").count().collect()
    if len(shares) < 2 or not good or not bad:
        share = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
        return QualityModel(good or b" ", bad or b" ", [0.0] * 3, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    # Both labels weigh as in all labelled rows.
    drawn = {r.label: r["count"] for r in shares}
    weight = F.when(F.col("label") == 1, counts[1] / drawn[1]).otherwise(counts[0] / drawn[0])
    points = cut_lineage(
        curve.select(F.col("label").cast("double"), weight.alias("weight"), compressed_sizes(spark, "text", good, bad).alias("x"))
    )
    vectors = points.withColumn("features", array_to_vector("x"))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(vectors)
    return QualityModel(good, bad, [float(c) for c in fitted.coefficients], float(fitted.intercept))


def spread(passages: list[bytes], size: int) -> bytes:
    """A dictionary of ``size`` bytes with an equal piece of every passage."""
    if not passages:
        return b""
    chosen = passages[:: max(1, len(passages) * 200 // size)]
    each = max(1, size // len(chosen))
    return b"\n".join(p[:each] for p in chosen)[:size]
