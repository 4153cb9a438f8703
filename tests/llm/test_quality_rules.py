"""Counts and verdicts of the quality rules on whole tables."""

import re

import pytest

from graphloom.llm.quality_rules import document_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    """(words, characters in words, symbols, repeated lines, words in repeated runs of three, base rules failed)"""
    words = WORD.findall(text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = {}
    for k in range(len(words) - 2):
        runs.setdefault(tuple(words[k : k + 3]), []).append(k)
    repeated = {k + d for places in runs.values() if len(places) > 1 for k in places for d in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_labelled_junk_goes_and_clean_texts_stay(spark, request, table):
    folder = request.getfixturevalue(table)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    rows = document_verdicts(spark, folder).collect()
    counts = [(str(r["doc_id"]), *[r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]) for r in rows]
    assert sorted(counts) == sorted((str(r["doc_id"]), *expected(r["text"])) for r in read("documents"))
    quality = {r["doc_id"]: r["quality"] for r in read("labels")}
    judged = [(quality[r["doc_id"]], r["kept"]) for r in rows if r["doc_id"] in quality and not r["base_failed"]]
    assert judged.count((0, False)) > 20 and judged.count((0, True)) == 0
    assert judged.count((1, True)) > 300 and judged.count((1, False)) == 0
