"""A quality score for whole texts: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Each class has a mean
and a covariance, shrunk towards the pooled diagonal, and a text's score is the
posterior probability of the good class: the difference of two Mahalanobis log
densities.  The covariances' Cholesky factors are worked out once and kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.llm.statistics import document_statistics
from graphloom.sources.tables import read_table

SHRINKAGE = 0.1
FOLDS = 5  # one in so many labelled documents is held out
THRESHOLD = 0.3


def features(s: str = "statistics") -> Column:
    """Statistics as an array of doubles of similar spread; shares are of words, characters or lines."""
    c = lambda name: F.col(f"{s}.{name}").cast("double")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1.0))
    chars, words, lines = c("word_chars"), c("n_words"), c("n_lines")
    root = lambda x: F.sqrt(x)  # spreads out small shares
    return F.array(
        F.log1p(words) / 4,
        share(chars, words) / 4,
        F.log1p(share(words, lines)) / 2,
        share(c("n_distinct_words"), F.pow(words, F.lit(0.9))),
        *[root(share(c(n), lines)) for n in ("n_dup_lines",)],
        *[root(share(c(n), words)) for n in ("n_repeat_words", "n_exclamations", "n_bars", "n_stops")],
        *[root(share(c(n), chars)) for n in ("n_symbols", "n_upper", "n_digits")],
    )


@dataclass
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors of the shrunk covariances, and constants."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def from_sums(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> QuadraticDiscriminant:
        """Fit from each class's row count, sum of vectors and sum of outer products.

        A class without rows gets the pooled mean and covariance, so scores stay defined.
        """
        d = sums.shape[1]
        total = max(counts.sum(), 1)
        pooled_mean = sums.sum(0) / total
        pooled = products.sum(0) / total - np.outer(pooled_mean, pooled_mean)
        target = np.diag(np.maximum(np.diag(pooled), 1e-3))
        means, factors, constants = [], [], []
        for n, s, p in zip(counts, sums, products, strict=True):
            mean = s / n if n else pooled_mean
            own = p / n - np.outer(mean, mean) if n else pooled
            mix = max(shrinkage, d / (d + n))
            factor = np.linalg.cholesky((1 - mix) * own + mix * target)
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            constants.append(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(factors), np.array(constants))

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The posterior probability of class 1 for each row of ``x``."""
        log_density = [
            k - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, k in zip(self.means, self.factors, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit(labelled: DataFrame, vector: str, label: str, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit on all rows with label 0 or 1 and a vector; sums are added up by Spark."""
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(vector).isNotNull())
    first = rows.select(F.size(vector).alias("d")).first()
    if first is None:
        return QuadraticDiscriminant(np.zeros((2, 1)), np.zeros((2, 1, 1)), np.zeros(2))
    d = first["d"]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = F.col(vector)
    sums = rows.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i]) for i in range(d)]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p"),
    )
    counts, first_order, second_order = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums.collect():
        counts[row.label], first_order[row.label] = row.n, row.s
        for (i, j), value in zip(pairs, row.p, strict=True):
            second_order[row.label, i, j] = second_order[row.label, j, i] = value
    return QuadraticDiscriminant.from_sums(counts, first_order, second_order, shrinkage)


def score(model: QuadraticDiscriminant, vector: Column) -> Column:
    """The probability of class 1 as a column."""

    @F.pandas_udf("double")
    def probability(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=float)
        x = np.stack(vectors.to_numpy())
        return pd.Series(model.probability(x[:, : model.means.shape[1]]))

    return probability(vector)


def held_out(id: str = "doc_id") -> Column:
    """Whether a document's label is kept away from the fit, by a checksum of its id."""
    return F.crc32(F.col(id).cast("string")) % FOLDS == 0


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    ``labels`` has ``(doc_id, quality)``; held-out rows and those with another label than
    0 or 1 are not learned from.  NULL and empty texts are scored too, as texts whose
    statistics are all zero.  Without any usable label all scores are one half.
    """
    spark = docs.sparkSession
    counted = document_statistics(docs, keep=["doc_id"]).select("row.doc_id", features().alias("x"))
    vectors = storage.materialize(spark, counted, "quality-features")
    known = labels.where(~held_out()).select("doc_id", "quality")
    model = fit(vectors.join(known, "doc_id"), "x", "quality")
    scored = vectors.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score(model, F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
