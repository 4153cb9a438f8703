"""Operators on whole texts against plain Python, on made-up rows with nulls, repeats and odd texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from graphloom.llm.near_duplicates import near_duplicates, plausible, sketches
from graphloom.llm.packing import pack_documents, plan_sequences
from graphloom.llm.pseudonyms import VALID_SOCIAL, luhn_sum, pseudonymise
from graphloom.llm.quality_classifier import quality_scores
from graphloom.llm.quality_rules import judge_by_rules, vote_weights
from graphloom.llm.repeated_passages import remove_repeated_passages
from graphloom.llm.source_mix import approximate_tokens, length_class, sample_mix
from graphloom.llm.token_counts import read_tokenizer, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string"


def texts(seed=3):
    """Made-up documents: clean texts, near and exact copies, shared passages and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéghilmnost", k=pick.randint(2, 8))) for _ in range(900)]
    say = lambda n: [pick.choice(words) for _ in range(n)]
    shared, out = say(90), []
    for i in range(30):
        own = say(pick.randint(60, 200))
        out.append(own)
        if i % 3 == 0:
            near = own.copy()
            near[pick.randrange(len(near))] = "Changed"
            out += [near, own]
        if i % 4 == 0:
            out.append(say(pick.randint(0, 40)) + shared + say(20))
    rows = [" ".join(w) for w in out]
    return [*rows, None, "", "   \n", "one", "One", "two words", "#$% " * 80, "As " * 300, "word " * 20000, "a\x0bb c 'tis <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 1, i, "x") for i, t in enumerate(texts())]
    rows += [(rows[4]), (None, "no id at all", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_near_duplicates_equal_brute_force(docs):
    got = by_id(near_duplicates(docs, shingle=2))
    sets = {}
    for i, t in enumerate(texts()):
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = set(zip(w, w[1:], strict=False)) or {tuple(w)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_likelihood_keeps_similar_pairs_and_drops_unlike_ones():
    draw = np.random.default_rng(1).integers(0, 2**64, 3000, dtype=np.uint64)
    sets = [np.sort(draw[:1000]), np.sort(draw[100:1100]), np.sort(draw[1500:2500])]
    registers = sketches(np.concatenate(sets), np.array([0, 1000, 2000, 3000]))
    likeliest, possible = plausible(registers[1:], np.array([1000, 1000]), registers[0], 1000, 0.8)
    assert possible.tolist() == [True, False]
    assert abs(likeliest[0] - 900 / 1100) < 0.08 and likeliest[1] < 0.1


def test_repeated_passages_equal_brute_force(docs):
    got, seen = by_id(remove_repeated_passages(docs)), set()
    for i, t in enumerate(texts()):
        w = WORD.findall(t or "")
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        gone = {n for k, x in enumerate(windows) if x in seen for n in range(k, k + 50)}
        seen.update(windows)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], hashlib.sha256(got[i]["text"].encode()).digest()) == (
            len(w), len(gone), hashlib.sha256(kept.encode()).digest()
        )


def test_tokens_and_packing_equal_the_tokenizer_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}
    counts = by_id(token_counts(docs, read_tokenizer()))
    assert {i: r["n_tokens"] for i, r in counts.items()} == {i: len(x) for i, x in ids.items()}
    places, found = {}, {}
    rows = pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), read_tokenizer()).collect()
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] == len(found.setdefault(r["doc_id"], [])) and r["length"] == len(r["ids"])
        found[r["doc_id"]] += r["ids"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == {i: [*x, 2] for i, x in ids.items()}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= -(-sum(map(len, found.values())) // 1024) + 1


def test_plan_fills_sequences_that_can_be_full():
    counts = np.zeros(11, np.int64)
    counts[[7, 3, 5, 10]] = [4, 4, 6, 2]
    assert sum(times for times, _ in plan_sequences(counts, 10)) == 4 + 3 + 2


def test_rules_reject_junk_and_keep_clean_texts(docs):
    got = {r["row"]["doc_id"]: r for r in judge_by_rules(docs).collect()}
    for i, t in enumerate(texts()):
        w = WORD.findall(t or "")
        assert got[i]["statistics"]["n_words"] == len(w)
        clean = len(w) >= 50 and len(set(w)) > 40
        assert got[i]["kept"] == clean, (i, t and t[:40])


@pytest.mark.parametrize("times", [1, 100, 10000])
def test_one_bad_vote_is_outvoted_in_corpora_of_any_size(times):
    junk = [[int(rule not in (i, (i + 1) % 8)) for rule in range(8)] for i in range(8)]
    votes = np.array([[1] * 8, [0] + [1] * 7, *junk])
    prior, gain = vote_weights(votes, np.array([900, 1] + [12] * 8) * times)
    odds = [prior + sum(gain[rule, v] for rule, v in enumerate(row)) for row in votes]
    assert [x >= 0 for x in odds] == [True, True] + [False] * 8


def test_classifier_tells_held_out_junk_apart(spark):
    pick = random.Random(1)
    rows = []
    for i in range(400):
        words = ["".join(pick.choices("aeinorst", k=pick.randint(2, 7))) for _ in range(80)]
        rows.append((i, " ".join(w + "###" * (i % 2) for w in words) if i else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(1, 400)] + [(7, None), (None, 1)], "doc_id long, quality int")
    got = by_id(quality_scores(docs, labels))
    assert len(got) == 400 and all(0 <= r["score"] <= 1 for r in got.values())
    held = [r for i, r in got.items() if r["held_out"] and i]
    assert len(held) > 40 and all(r["predicted"] == 1 - r["doc_id"] % 2 for r in held)
    assert {r["score"] for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # All personal data here is made up.
    rows = [
        "card 4111 1111 1111 1111 and 4111111111111111", "not a card 4111111111111112", "born 1980-02-29.", "on 1980-02-31",
        "mail jo.doe1@example.com", "call +1 (555) 555-0100", "host 10.0.0.1 or 10.0.0.999", None, "", "plain",
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, found string")
    out = [r["text"] for r in pseudonymise(df, "test key").orderBy("doc_id").collect()]
    spaced, plain = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}) and (\d{16})", out[0]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    from pyspark.sql import functions as F

    assert spark.range(1).select(luhn_sum(F.lit(plain)) % 10).first()[0] == 0
    assert out[1] == rows[1] and out[3] == rows[3] and out[7:] == rows[7:]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d\.", out[2]) and out[2] != rows[2]
    assert re.fullmatch(r"mail [a-z]{2}\.[a-z]{3}\d@example\.com", out[4]) and out[4] != rows[4]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", out[5]) and out[5] != rows[5]
    assert out[6].endswith(" or 10.0.0.999") and "10.0.0.1 " not in out[6]


def test_pseudonyms_replace_capital_keys_and_whole_passwords(spark):
    # The keys and passwords are made up.
    key, long = "9A0B" * 10, "Ab1-" * 50
    rows = [f'TOKEN = "{key}"', f"password={long} end", "password=jo@example.com!x1", "PASSWORD=A@BCD"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = [r["text"] for r in pseudonymise(df, "test key").orderBy("doc_id").collect()]
    assert re.fullmatch(r'TOKEN = "(\d[A-F]\d[A-F]){10}"', out[0]) and key not in out[0]
    assert re.fullmatch(r"password=([A-Z][a-z]\d-){50} end", out[1]) and long[64:] not in out[1]
    assert re.fullmatch(r"password=[a-z]{2}@[a-z]{7}\.[a-z]{3}![a-z]\d", out[2]) and "example.com" not in out[2]
    assert re.fullmatch(r"PASSWORD=[A-Z]@[A-Z]{3}", out[3]) and "@BCD" not in out[3]


def test_social_security_numbers_stay_valid_and_the_key_stays_hidden(spark, capfd):
    # The numbers are made up for this test.
    numbers = [f"{a:03}-{g:02}-{n:04}" for a, g, n in zip(range(1, 600, 7), range(1, 90), range(1, 9000, 97), strict=False)]
    df = spark.createDataFrame([(1, " ".join(numbers)), (2, numbers[3] + ", 000-12-3456 and 1-234-56-7890")], "doc_id long, text string")
    hidden = pseudonymise(df, "a key nobody may see")
    first, second = [r["text"] for r in hidden.orderBy("doc_id").collect()]
    others = first.split(" ")
    assert len(set(others)) == len(numbers) and all(re.fullmatch(VALID_SOCIAL, n) for n in others) and not set(others) & set(numbers)
    assert second == others[3] + ", 000-12-3456 and 1-234-56-7890"
    hidden.explain("extended")
    plan = capfd.readouterr().out + str(hidden._jdf.queryExecution())
    assert "Physical Plan" in plan and "nobody may see" not in plan


def test_mix_meets_the_targets(spark, docs):
    from pyspark.sql import functions as F

    targets = {
        "source": spark.createDataFrame([("s0", 0.5), ("s1", 0.5)], "value string, target double"),
        "lang": spark.createDataFrame([("en", 0.4), (None, 0.6)], "value string, target double"),
    }
    rows = docs.where("source IS NOT NULL")
    got = sample_mix(rows, length_class(F.col("text")), approximate_tokens(F.col("text")), targets).collect()
    assert len(got) == rows.count()
    expected = {}
    for r in got:
        for name in ("source", "lang"):
            expected[name, r[name]] = expected.get((name, r[name]), 0) + r["tokens"] * r["probability"]
    assert expected["source", "s0"] == pytest.approx(expected["source", "s1"], rel=1e-3)
    assert expected["lang", None] == pytest.approx(1.5 * expected["lang", "en"], rel=1e-3)
    assert max(r["probability"] for r in got) == pytest.approx(1)


def test_a_rare_source_does_not_shrink_the_mix(spark):
    from pyspark.sql import functions as F

    rows = [(i, "word " * (20 + i % 50), ("en", "de", "fr")[i % 7 % 3], f"s{i % 11 % 4}") for i in range(2000)]
    rare = [(-1, "one short note", "en", "a source of its own")]
    for extra in ([], rare):
        table = spark.createDataFrame(rows + extra, "doc_id long, text string, lang string, source string")
        got = sample_mix(table, length_class(F.col("text")), approximate_tokens(F.col("text"))).collect()
        assert sum(r["tokens"] * r["probability"] for r in got) == pytest.approx(0.5 * sum(r["tokens"] for r in got), rel=1e-3)
        assert 0.45 < sum(r["kept"] for r in got) / len(got) < 0.55
        assert all(r["kept"] and r["probability"] == pytest.approx(1) for r in got if r["row"]["doc_id"] == -1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    from pyspark.sql import functions as F

    for result in (
        near_duplicates(none), remove_repeated_passages(none), token_counts(none, read_tokenizer()), pack_documents(none, read_tokenizer()),
        judge_by_rules(none), quality_scores(none, labels), pseudonymise(none, "k"),
        sample_mix(none, length_class(F.col("text")), approximate_tokens(F.col("text"))),
    ):
        assert result.collect() == []
