"""Merkle manifests against plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from graphloom.llm.manifest import build_manifest, leaf_digest, proof_digest, root_of


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merged(nodes):
    """The last node, and for each node the digests before and after it, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                beside = "".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)
                for leaf in members[i]:
                    paths[leaf].append(beside)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """(id, leaf, subroot, root, digests beside the path) for rows of (id, source, leaf)."""
    groups = {}
    for id, source, leaf in rows:
        groups.setdefault(source, []).append((id is not None, id or 0, leaf, id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [merged([r[2] for r in sorted(groups[name])]) for name in names]
    root, above = merged([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), rest in zip(names, trees, above, strict=True):
        for row, path in zip(sorted(groups[name]), paths, strict=True):
            out.append((row[3], row[2], subroot, root, digest("".join(a + b for a, b in path + rest))))
    return out


def test_manifest_equals_brute_force(spark):
    pick = random.Random(4)
    ids = [*range(-40, 700), *{pick.randrange(1000, 1 << 62) for _ in range(60)}, *{-pick.randrange(1000, 1 << 62) for _ in range(9)}, (1 << 63) - 1, -(1 << 63)]
    rows = [(i, pick.choice(["a"] * 9 + ["b", "é", "", None]), f"text {i}", "clash") for i in ids]
    rows += [(5000 + i, f"site{i}", "x", None) for i in range(40)] + [(1, "alone", None, None), (2, "pair", "", ""), (3, "pair", "", "")]
    rows += [rows[3], rows[3], (*rows[3][:2], "another text", None), (None, "a", "no id", None), (None, "a", None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, row string").repartition(5)
    manifest = build_manifest(docs.withColumn("leaf", leaf_digest("doc_id", "source", "text")))
    got = manifest.select("row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), root_of(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert all(r["folded"] == r["root"] for r in got)
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [(i, s, digest(value(i) + value(s) + value(t))) for i, s, t, _ in rows]
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, expected(leaves)))


def test_a_changed_leaf_leads_to_another_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), leaf_digest("id").alias("leaf"))
    row = build_manifest(docs).select("root", root_of(F.sha2(F.lit("changed"), 256), F.col("path")).alias("other")).first()
    assert row["root"] != row["other"]


def test_single_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "s", digest("x"))], "doc_id long, source string, leaf string")
    row = build_manifest(docs).first()
    assert (row["subroot"], row["root"], row["path"]) == (digest("x"), digest("x"), [])
    assert build_manifest(docs.limit(0)).collect() == []
