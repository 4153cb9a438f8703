"""Sampling documents so that sources, languages and topics get chosen shares of the tokens.

Iterative proportional fitting (Deming and Stephan, 1940) rakes the token weight of every
combination of source, language and topic until the totals of each meet their targets.
No combination can weigh more than its tokens: scarce ones are kept whole and the others
make up for them, so that a rare source does not shrink the sample.  A document's
probability to be kept is its combination's weight per token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
EVENNESS = 0.7  # a target share is in proportion to the present share to this power
KEEP = 0.5  # the share of all tokens that a sample without given targets keeps
TOLERANCE, MOST_ROUNDS = 1e-4, 30


def approximate_tokens(text: Column) -> Column:
    """One token for every four bytes; at least one."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def length_class(text: Column) -> Column:
    """A stand-in for the topic where a table has none: notes, articles and long reads."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1000, "note").when(size < 10000, "article").otherwise("long read")


def tempered_targets(cells: DataFrame, dimension: str, power: float = EVENNESS) -> DataFrame:
    """``(value, target)``: shares that favour small values of a dimension over large ones."""
    totals = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("w"))
    whole = totals.agg(F.sum("w")).first()[0] or 1.0
    return totals.select("value", (F.col("w") / whole).alias("target"))


def kept_per_share(values: DataFrame, tokens: int, keep: float | None) -> tuple[float, dict[str, float]]:
    """The tokens to keep, and for each dimension how many of them a target share of 1 stands for.

    ``values`` has ``(dimension, available, target)`` for every value with a target.  Values
    with fewer tokens than their target calls for are kept whole, and the factor of their
    dimension grows until the others make up for them.  Without ``keep``, as many tokens are
    kept as all values can have at their target shares.
    """
    sums = values.groupBy("dimension").agg(F.sum("available"), F.sum("target"), F.min(F.col("available") / F.col("target"))).collect()
    kept = min([min(available, scarcest * target if keep is None else keep * tokens) for _, available, target, scarcest in sums], default=0)
    factors = {name: kept / target for name, _, target, _ in sums}
    for _ in range(MOST_ROUNDS if factors else 0):
        factor = F.coalesce(*[F.when(F.col("dimension") == name, x) for name, x in factors.items()])
        whole = F.col("available") <= factor * F.col("target")
        split = values.groupBy("dimension").agg(F.sum(F.when(whole, F.col("available")).otherwise(0)), F.sum(F.when(~whole, F.col("target"))))
        grown = {name: (kept - held) / free for name, held, free in split.collect() if free}
        if all(x <= factors[name] * (1 + 1e-9) for name, x in grown.items()):
            break
        factors |= grown
    return float(kept), factors


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float | None = None) -> DataFrame:
    """``cells`` with a column ``weight``: how many of their tokens to keep.

    ``cells`` has the dimensions and ``tokens`` above zero, one row per combination.
    The weights add up to the share ``keep`` of all tokens, and those of each value to its
    target share of that, or to all its tokens if it has fewer.  Without ``keep``, the
    sample is as large as the values with the fewest tokens for their targets allow.
    Values without a target get weight 0.  If the targets can't all be met, as when a
    combination they call for is missing, the last round's weights are returned.
    """
    spark = cells.sparkSession
    store = storage.RoundStore(spark, storage.new_work_dir(spark, "raking"))
    columns = cells.columns
    for name, target in targets.items():
        wanted = target.select(F.col("value").alias("_value"), F.col("target").alias(f"_{name}"))
        cells = cells.join(wanted, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{name}"])
    cells = storage.materialize(spark, cells, "mix-targets")
    values = [
        cells.groupBy(name).agg(F.sum("tokens").alias("available"), F.first(f"_{name}").alias("target")).select(F.lit(name).alias("dimension"), "available", "target")
        for name in targets
    ]
    values = storage.materialize(spark, reduce(DataFrame.unionAll, values).where("target > 0"), "mix-values")
    kept, factors = kept_per_share(values, cells.agg(F.sum("tokens")).first()[0] or 0, keep)
    for name in targets:
        available = F.sum("tokens").over(Window.partitionBy(name))
        cells = cells.withColumn(f"_{name}", F.least(available.cast("double"), F.col(f"_{name}") * factors.get(name, 0.0)))
    weights = store.save(cells.withColumn("weight", F.col("tokens").cast("double")), 0)
    for step in range(1, MOST_ROUNDS + 1):
        off = F.lit(0.0)
        for name in targets:
            value, target, total, free = Window.partitionBy(name), F.col(f"_{name}"), F.col("_total"), F.col("_free")
            weights = weights.withColumn("_total", F.sum("weight").over(value)).withColumn(
                "_free", F.sum(F.when(F.col("weight") < F.col("tokens"), F.col("weight")).otherwise(0.0)).over(value)
            )
            off = F.greatest(off, F.abs(total - target)) if step > 1 else F.lit(float("inf"))
            by = F.when((target > total) & (free > 0), (target - total + free) / free).when(total > 0, target / total).otherwise(0.0)
            weights = weights.withColumn("_off", off).withColumn("weight", F.least(F.col("tokens").cast("double"), F.col("weight") * by))
            off = F.col("_off")
        weights = store.save(weights.drop("_total", "_free"), step)
        if (weights.agg(F.max("_off")).first()[0] or 0.0) <= TOLERANCE * kept:
            break
        weights = weights.drop("_off")
    return weights.select(*columns, "weight")


def sample_mix(
    docs: DataFrame, topic: Column, tokens: Column, targets: dict[str, DataFrame] | None = None, id: str = "doc_id", seed: int = 7, keep: float | None = None
) -> DataFrame:
    """``(row, source, lang, topic, tokens, probability, kept)``, one row per row of ``docs``.

    ``row`` is a struct of all columns.  The sample has the share ``keep`` of all tokens,
    and its sources, languages and topics have the target shares of it; those with too few
    tokens are kept whole.  Without ``keep``, given targets are met in full by a sample as
    large as they allow, and the default targets share out half of all tokens.  NULL is a
    value like any other.  Whether a document stays depends on a hash of its id and text,
    so every run keeps the same ones.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id, "text"), 11) / float(1 << 53)
    rows = docs.select(F.struct("*").alias("row"), "source", "lang", topic.alias("topic"), tokens.alias("tokens"), draw.alias("draw"))
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = storage.materialize(docs.sparkSession, cells, "mix-cells")
    if targets is None:
        targets, keep = {d: tempered_targets(cells, d) for d in DIMENSIONS}, KEEP if keep is None else keep
    raked = rake(cells, targets, keep)
    rates = raked.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], (F.col("weight") / F.col("tokens")).alias("probability"))
    same = reduce(Column.__and__, [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS])
    return (
        rows.join(rates, same, "left")
        .withColumn("kept", F.col("draw") < F.col("probability"))
        .select("row", *DIMENSIONS, "tokens", "probability", "kept")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling probability of every document, and whether it stays in the mix."""
    text = F.col("text")
    mixed = sample_mix(read_table(spark, folder, "documents"), length_class(text), approximate_tokens(text))
    return mixed.select("row.doc_id", *DIMENSIONS, "tokens", "probability", "kept")
