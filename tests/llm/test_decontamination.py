"""Benchmark passages in documents against plain Python."""

import random
import re

import pytest

from graphloom.llm.decontamination import contaminated_documents, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def runs_of(items, window=10):
    """Every run of every item, with the ids of the items that have it."""
    runs = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            runs.setdefault(tuple(words[k : k + size]), set()).add(item)
    return runs


def expected(text, runs):
    """Word count, words hit and items found, by looking up every run of words."""
    words, hit, found = words_of(text), set(), set()
    for size in {len(r) for r in runs}:
        for k in range(len(words) - size + 1):
            items = runs.get(tuple(words[k : k + size]))
            if items:
                hit.update(range(k, k + size))
                found |= items
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_passages_equal_brute_force_on_odd_rows(spark):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéghil", k=pick.randint(1, 4))) for _ in range(60)]
    say = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    long_items = [say(pick.randint(11, 40)) for _ in range(12)]
    items = [(i, " ".join(w)) for i, w in enumerate(long_items)]
    items += [(20, " ".join(long_items[0])), (21, "Two words"), (22, "single"), (23, None), (24, "?! ..."), (None, " ".join(long_items[1])), (2, "Other text of item two"), (100, "x" * 50)]
    texts = [None, "", "?!", "TWO-words, single", "two", "x" * 50, "word " * 5000, " ".join(long_items[1]).upper()]
    for i in range(60):
        passage = long_items[i % 12]
        start = pick.randrange(len(passage) - 8)
        texts.append(". ".join(say(pick.randint(0, 30)) + passage[start : start + pick.randint(5, 30)] + say(pick.randint(0, 30))))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(9, texts[9], "clash"), (9, texts[12], None), (None, texts[10], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(docs, benchmark).collect()
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got), key=key) == sorted(
        ((i, *expected(t, runs_of(items))) for i, t, _ in rows), key=key
    )


def test_spans_cover_the_words_hit(spark):
    docs = spark.createDataFrame([(1, "a b one two three four")], "doc_id long, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame([("q", "One two, three")], "item_id string, text string")).first()
    assert (found["n_hit"], found["items"], [tuple(s) for s in found["spans"]]) == (3, ["q"], [(2, 3)])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in find_benchmark_passages(docs, items).collect()] == [(2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), items).collect() == []


@pytest.mark.parametrize("table", ["small", "odd"])
def test_documents_table(spark, request, table):
    folder = request.getfixturevalue(table)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    runs = runs_of([(r["item_id"], r["text"]) for r in read("benchmark")])
    got = [(str(r["doc_id"]), r["n_words"], r["n_hit"], r["n_items"]) for r in contaminated_documents(spark, folder).collect()]
    want = []
    for r in read("documents"):
        n_words, n_hit, found = expected(r["text"], runs)
        want.append((str(r["doc_id"]), n_words, n_hit, len(found)))
    assert sorted(got) == sorted(want) and any(r[2] for r in want)
