"""A tamper-evident manifest of a dataset: Merkle trees over the documents of each group.

Every document is a leaf, known by a digest of its values.  In each group (such as a
source) leaves are in order of their ids, runs of 16 nodes become one node until a single
one is left, and the groups' nodes become the root in the same way.  With the digests
beside its path, a document can be checked against the root alone.

Leaves get their places without sorting.  The ids of a group are a compressed bitmap: one
64-bit word for each 64 ids, and none where there are no ids.  A directory counts the ids
before each word, in levels of at most 65,536 entries, so that no task holds a whole group.
A leaf's place is the directory's count plus the number of set bits before its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom import storage

FANOUT_BITS = 4  # 16 nodes become one
DIRECTORY_BITS = (10, 16, 16)  # a directory entry covers so many bits of the number of a word
NO_ID = -(1 << 58)  # the word of rows without an id, before all others


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*values: str | Column) -> Column:
    """The digest of a document's values: each as its byte count, a colon and the text, or ``-`` if NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _counts_before(words: DataFrame) -> DataFrame:
    """``words`` (``group, word, n, ...``) with ``before``, the sum of ``n`` over smaller words of the group."""
    levels = [words]
    for bits in DIRECTORY_BITS:
        part = F.shiftright("word", bits).alias("word")
        levels.append(levels[-1].groupBy("group", part).agg(F.sum("n").alias("n")))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("group", "part").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = levels.pop().withColumn("part", F.lit(0)).withColumn("before", earlier).drop("part")
    for level, bits in zip(reversed(levels), reversed(DIRECTORY_BITS), strict=True):
        above = counted.select("group", F.col("word").alias("part"), F.col("before").alias("start"))
        own = level.withColumn("part", F.shiftright("word", bits)).withColumn("before", earlier)
        counted = own.join(above, ["group", "part"]).withColumn("before", F.col("start") + F.col("before")).drop("part", "start")
    return counted


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``group, id, leaf, row``) with ``place``, from 0 in each group, in order of ids."""
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(NO_ID)))
    bit = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    words = leaves.groupBy("group", "word").agg(F.bit_or(bit).alias("bits"), F.count(F.lit(1)).alias("n"))
    words = _counts_before(words).select("group", "word", "before", "bits", (F.bit_count("bits") == F.col("n")).alias("distinct"))
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, CAST(id & 63 AS INT))"))
    distinct = leaves.join(words.where("distinct"), ["group", "word"]).withColumn("place", F.col("before") + lower)
    order = Window.partitionBy("group", "word").orderBy("id", "leaf")
    repeated = leaves.join(words.where("distinct IS NOT TRUE"), ["group", "word"])
    repeated = repeated.withColumn("place", F.col("before") + F.row_number().over(order) - 1)
    columns = ["group", "place", "leaf", "row"]
    return distinct.select(*columns).unionByName(repeated.select(*columns))


def _merged(nodes: DataFrame, work: str) -> list[DataFrame]:
    """Levels of runs ``(group, place, nodes, leaf)``, up to the one with a single run in each group.

    ``nodes`` is the run in order and ``leaf`` its digest.  A group's only node isn't merged.
    """
    spark, levels = nodes.sparkSession, []
    while True:
        slot = F.struct((F.col("place") % (1 << FANOUT_BITS)).alias("slot"), "leaf", "row")
        runs = nodes.groupBy("group", F.shiftright("place", FANOUT_BITS).alias("place")).agg(F.array_sort(F.collect_list(slot)).alias("nodes"))
        merged = digest(F.array_join("nodes.leaf", ""))
        runs = runs.withColumn("leaf", F.when(_alone(), F.col("nodes")[0]["leaf"]).otherwise(merged))
        levels.append(storage.materialize(spark, runs, f"level-{len(levels)}", work))
        if not levels[-1].agg(F.max("place")).first()[0]:
            return levels
        nodes = levels[-1].select("group", "place", "leaf", F.lit(None).cast("boolean").alias("row"))


def _alone() -> Column:
    return (F.col("place") == 0) & (F.size("nodes") == 1)


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(group, place, leaf, row, path)`` for the nodes of the lowest level.

    ``tops`` has ``(group, path)``, the path from each group's last node on.  A path is an
    array of ``(before, after)``, the digests beside the node, from below to above.
    """
    paths = tops.withColumn("place", F.lit(0).cast("long"))
    for runs in reversed(levels):
        paths = runs.drop("leaf").join(paths, ["group", "place"]).withColumn("all", F.array_join("nodes.leaf", ""))
        paths = paths.select("group", "place", "path", "all", _alone().alias("alone"), F.posexplode("nodes").alias("at", "node"))
        beside = F.struct(
            F.expr("substr(all, 1, at * 64)").alias("before"), F.expr("substr(all, (at + 1) * 64 + 1)").alias("after")
        )
        paths = paths.select(
            "group",
            (F.shiftleft("place", FANOUT_BITS) + F.col("at")).alias("place"),
            "node.leaf",
            "node.row",
            F.when(F.col("alone"), F.col("path")).otherwise(F.concat(F.array(beside), F.col("path"))).alias("path"),
        )
    return paths


def _numbered(groups: DataFrame, work: str) -> DataFrame:
    """``groups`` with ``place``, their number in order of ``group``, by counts of sorted partitions."""
    spark = groups.sparkSession
    ordered = storage.materialize(spark, groups.orderBy("group").withColumn("at", F.monotonically_increasing_id()), "groups", work)
    part = F.shiftright("at", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.col("at") - F.shiftleft("part", 33)
    return ordered.withColumn("part", part).join(parts, "part").withColumn("place", F.col("before") + within).drop("at", "part", "before")


def build_manifest(leaves: DataFrame, group: str = "source", id: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``(row, leaf, subroot, root, path)``, one row per row of ``leaves``.

    ``leaves`` has the digest of each document in ``leaf``, and ``row`` returns all its
    columns.  Ids are whole numbers.  Groups are in order of their names, with NULL first.
    Rows with a NULL id come first in their group, and rows that share an id are in order
    of their digests.  ``subroot`` is the group's node and ``root`` the node of all groups.
    ``path`` lists the digests before and after the node, from the leaf to the root;
    :func:`root_of` leads along it, and :func:`proof_digest` gives its digest.
    """
    spark = leaves.sparkSession
    work = storage.new_work_dir(spark, "manifest")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = leaves.select(name.alias("group"), F.col(id).cast("long").alias("id"), F.col(leaf).alias("leaf"), F.struct("*").alias("row"))
    levels = _merged(_placed(storage.materialize(spark, leaves, "leaves", work)), work)
    groups = _numbered(levels[-1].select("group", "leaf"), work)
    nodes = groups.select(F.lit("").alias("group"), "place", "leaf", F.col("group").alias("row"))
    above = _merged(nodes, work)
    root = above[-1].first()
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    tops = _paths(above, above[-1].select("group", no_path.alias("path")))
    tops = storage.materialize(spark, tops.select(F.col("row").alias("group"), F.col("leaf").alias("subroot"), "path"), "groups", work)
    found = _paths(levels, tops.select("group", "path")).join(tops.select("group", "subroot"), "group")
    return found.select("row", "leaf", "subroot", F.lit(root and root["leaf"]).cast("string").alias("root"), "path")


def root_of(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def proof_digest(path: Column) -> Column:
    """The digest of all digests in a path."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""))
