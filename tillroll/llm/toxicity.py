"""Toxic text by weak supervision.

Many voters look at a text, each for one sign: an insult, a word beginning that is far more
common in toxic documents, or several different signs together. A generative label model
starts from a labelled sample and estimates from the votes how often each voter is right and
which voters say the same thing twice, and turns the votes of a document into a probability. A
linear classifier learns these probabilities from the counts of the signs and scores all
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import slices, words
from tillroll.llm.samples import draw_texts
from tillroll.session import ship_library

# English insults, by theme: wits, worth, disgust, mockery.
INSULTS = (
    "idiot moron stupid dumb imbecile fool worthless pathetic useless loser trash garbage "
    "disgusting scum filth vermin vile clown freak pig"
).split()

BEGINNINGS = (5, 6, 7, 8)  # letters of a word beginning


@dataclass
class ToxicityModel:
    signs: list[str]
    weights: list[float]
    intercept: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Probability that each text is toxic. Null and empty texts show no sign."""
        weights = F.array(*map(F.lit, self.weights))
        parts = F.transform(sign_features(spark, text, self.signs), lambda x, i: x * F.get(weights, i))
        return 1 / (1 + F.exp(-F.aggregate(parts, F.lit(self.intercept), lambda a, b: a + b)))


def sign_features(spark: SparkSession, text: Column | str, signs: list[str]) -> Column:
    """For each sign log(1 + the words that begin with it), then log(1 + different words with a
    sign) and log(1 + all words with a sign)."""
    ship_library(spark)

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [np.zeros((0, len(signs) + 2))]
            rows += [count_signs(data, offsets, signs) for data, offsets in slices(texts)]
            values = np.log1p(np.concatenate(rows))
            cuts = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
            yield pa.ListArray.from_arrays(cuts, pa.array(values.ravel()))

    return features(text)


def count_signs(data: np.ndarray, offsets: np.ndarray, signs: list[str]) -> np.ndarray:
    found, cuts = words(data, offsets)
    coded = found.dictionary_encode()
    picks = coded.indices.to_numpy(zero_copy_only=False)
    counts = np.zeros((len(offsets) - 1, len(signs) + 2))
    any_sign = np.zeros(len(coded.dictionary), bool)
    lengths = np.array(list(map(len, signs)))
    for length in np.unique(lengths).tolist():
        own = [i for i, n in enumerate(lengths) if n == length]
        heads = pc.utf8_slice_codeunits(coded.dictionary, 0, length)
        sign = pc.index_in(heads, pa.array([signs[i] for i in own], heads.type)).fill_null(-1).to_numpy(zero_copy_only=False)
        any_sign |= sign >= 0
        at = np.flatnonzero(sign[picks] >= 0)
        row = np.searchsorted(cuts, at, "right") - 1
        np.add.at(counts, (row, np.array(own)[sign[picks[at]]]), 1)
    at = np.flatnonzero(any_sign[picks])
    row = np.searchsorted(cuts, at, "right") - 1
    different = np.unique(row * len(any_sign) + picks[at]) // max(1, len(any_sign))
    np.add.at(counts, (different, -2), 1)
    np.add.at(counts, (row, -1), 1)
    return counts


def mine_signs(labelled: DataFrame, count: int = 60, min_share: float = 0.005, min_ratio: float = 5.0) -> list[str]:
    """Word beginnings that are at least ``min_ratio`` times as frequent among toxic documents as
    among others, the most telling first."""
    text = F.translate(F.lower("text"), "\t\n\x0b\x0c\r", "     ")
    heads = F.transform(F.split(text, " "), lambda w: F.array(*(F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in BEGINNINGS)))
    seen = labelled.select("label", F.explode(F.array_distinct(F.array_compact(F.flatten(heads)))).alias("head"))
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return []
    shares = seen.groupBy("head").agg(
        *((F.count(F.when(F.col("label") == k, 1)) / sizes[k]).alias(f"share{k}") for k in (0, 1))
    )
    telling = shares.where((F.col("share1") >= min_share) & (F.col("share1") >= min_ratio * F.col("share0")))
    return [r.head for r in telling.orderBy(F.desc(F.col("share1") - F.col("share0")), "head").limit(count).collect()]


def label_model(votes: np.ndarray, share: float, first: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row of ``votes`` (0 or 1 by voter) is toxic, given about which
    ``share`` of all rows is, and a first guess of each row's probability.

    The rates at which voters speak on toxic and on other rows are fitted by expectation
    maximisation, from the votes alone once the first guess has told which side is which. What two
    voters agree on beyond that is correlation, and a voter counts for less the more others repeat
    it."""
    posterior = first
    for _ in range(rounds):
        rates = [(votes.T @ p + 0.1) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        expected = np.outer(posterior, rates[0]) + np.outer(1 - posterior, rates[1])
        rest = votes - expected
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        weight = 1 / correlation.sum(axis=0)
        odds = votes @ (weight * np.log(rates[0] / rates[1])) + (1 - votes) @ (weight * np.log((1 - rates[0]) / (1 - rates[1])))
        posterior = 1 / (1 + np.exp(-np.clip(odds + np.log(share / (1 - share)), -30, 30)))
    return posterior


def train(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 1 for toxic or 0).

    Labels serve to find signs and to start the label model; the classifier learns from the
    label model's probabilities. About ``sample`` documents of each label are used, by a hash of
    their doc_id. Rows without text or label are left out; without rows of both labels every text
    scores as the share of toxic rows."""
    spark = docs.sparkSession
    drawn, sizes = draw_texts(docs, labels, sample)
    share = min(max((sizes.get(1, 0)) / max(1, sum(sizes.values())), 1e-6), 1 - 1e-6)
    if drawn.select("label").distinct().count() < 2:
        return ToxicityModel(["\n"], [0.0] * 3, float(np.log(share / (1 - share))))
    signs = list(dict.fromkeys(INSULTS + mine_signs(drawn)))
    rows = drawn.select("label", sign_features(spark, "text", signs).alias("x"), "doc_id").toArrow()  # about 2 * sample
    rows = rows.sort_by("doc_id")
    x = np.array(rows["x"].to_pylist())
    # Rows are drawn again so that toxic ones have their share of all.
    label = rows["label"].to_numpy()
    each = np.where(label == 1, sizes[1] / (label == 1).sum(), sizes[0] / (label == 0).sum())
    again = np.random.default_rng(0).choice(len(x), len(x), p=each / each.sum())
    # Each sign votes, and so do 2, 3, 4 and 6 or more words with one, different or in all.
    several = [x[again, i] > np.log(k) + 1e-9 for i in (-2, -1) for k in (2, 3, 4, 6)]
    votes = np.column_stack([x[again, :-2] > 0, *several]).astype(float)
    posterior = label_model(votes, share, label[again].astype(float))
    soft = [(x[i].tolist(), y, w) for i, p in zip(again, posterior.tolist()) for y, w in ((1.0, p), (0.0, 1 - p))]
    points = spark.createDataFrame(soft, "x array<double>, label double, weight double")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=60).fit(points.withColumn("features", array_to_vector("x")))
    return ToxicityModel(signs, [float(c) for c in fitted.coefficients], float(fitted.intercept))
