"""Quality filtering by rules that vote, weighed by how reliable each one proves to be.

Each rule looks at one statistic of a text and votes "good" or "bad", or abstains.
Expectation-maximisation over all texts estimates how often each rule gives each vote
on good and on bad texts (Dawid and Skene, 1979), without labels.  The posterior
probability that a text is good then decides, so one noisy rule cannot reject a text
that the others vouch for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.llm.statistics import document_statistics
from graphloom.sources.tables import read_table

GOOD, BAD, ABSTAIN = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LEAST_SHARE = 0.01  # how often, at least, good and bad texts alike are taken to get any vote


def _vote(value: Column, good: float, bad: float, when: Column) -> Column:
    """Good up to ``good``, bad from ``bad`` on, no vote between or where ``when`` is false."""
    return F.when(~when, ABSTAIN).when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)


def rules(s: str = "statistics") -> dict[str, Column]:
    """The votes on a text from its statistics; texts without words get none."""
    c = lambda name: F.col(f"{s}.{name}").cast("double")
    some = F.col(f"{s}.n_words") > 0
    chars, words, lines = c("word_chars"), c("n_words"), F.greatest(c("n_lines"), F.lit(1.0))
    letters = c("n_upper") + c("n_lower")
    return {
        "symbols": _vote(c("n_symbols") / chars, 0.005, 0.03, some),
        "bars": _vote(c("n_bars") / words, 0.005, 0.1, some),
        "capitals": _vote(c("n_upper") / F.greatest(letters, F.lit(1.0)), 0.08, 0.25, some & (letters > 0)),
        "exclamations": _vote(c("n_exclamations") / words, 0.05, 0.25, some),
        "repeated_lines": _vote(c("n_dup_lines") / lines, 0.1, 0.3, some & (lines > 2)),
        "repeated_runs": _vote(c("n_repeat_words") / words, 0.1, 0.3, some),
        "few_words": _vote(-c("n_distinct_words") / F.pow(words, F.lit(0.9)), -1.0, -0.75, some),
        "word_length": _vote(F.abs(chars / words - 5.25), 1.2, 2.0, some),
    }


def vote_weights(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log odds of "good" before any vote, and what each rule's (bad, good, no) vote adds.

    ``votes`` has a row for each distinct combination, ``counts`` how many texts cast it.
    A text starts as bad in proportion to its bad votes, so the classes keep their
    meaning.  ``LEAST_SHARE`` keeps a vote that one class never gets from deciding alone.
    It is a share, not a number of texts, so a vote weighs the same in corpora of any size.
    A bad vote never speaks for a text.
    """
    column = np.where(votes == ABSTAIN, 2, votes)
    one_hot = (column[:, :, None] == np.arange(3)).astype(float)
    n_bad = (votes == BAD).sum(1)
    good = np.clip(1 - n_bad / 2, 0.05, 0.95)
    counts = counts / max(counts.sum(), 1)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        size = np.maximum(weight.sum(1), LEAST_SHARE)
        share = np.maximum(np.einsum("kn,nrv->krv", weight, one_hot) / size[:, None, None], LEAST_SHARE)
        share /= share.sum(2, keepdims=True)
        prior = np.log(size[1] / size[0])
        gain = np.log(share[1] / share[0])
        gain[:, BAD] = np.minimum(gain[:, BAD], 0)
        before, good = good, 1 / (1 + np.exp(-np.clip(prior + np.einsum("nrv,rv->n", one_hot, gain), -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return float(prior), gain


def judge_by_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(row, statistics, base_failed, p_good, kept)`` for every row of ``docs``.

    ``row`` is a struct of the columns in ``keep`` (by default all).  ``base_failed``
    marks texts under 50 words and those with over half of their words in repeated
    three-word runs; they are never kept.  Others are kept if the posterior probability
    ``p_good`` is at least one half.  NULL and empty texts fail, and texts without words
    take no part in the estimates, as no rule votes on them.  The statistics are
    written once to the shared checkpoint folder; only the number of texts for each
    combination of votes (at most 3 to the number of rules) comes to the driver.
    """
    spark = docs.sparkSession
    votes = rules()
    counted = storage.materialize(spark, document_statistics(docs, text, keep), "text-statistics")
    base_failed = (F.col("statistics.n_words") < MIN_WORDS) | (
        100 * F.col("statistics.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("statistics.n_words")
    )
    cast = counted.where("statistics.n_words > 0").select(*[v.alias(name) for name, v in votes.items()])
    table = np.array([tuple(r) for r in cast.groupBy(*votes).count().collect()], np.int64).reshape(-1, len(votes) + 1)
    prior, gain = vote_weights(table[:, :-1], table[:, -1])
    odds = F.lit(prior)
    for (bad, good, none), vote in zip(gain.tolist(), votes.values(), strict=True):
        odds = odds + F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(none)
    return (
        counted.withColumn("base_failed", base_failed)
        .withColumn("p_good", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts, the base rules' result and the verdict for every document."""
    judged = judge_by_rules(read_table(spark, folder, "documents"), keep=["doc_id"])
    counts = [F.col(f"statistics.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "p_good")
