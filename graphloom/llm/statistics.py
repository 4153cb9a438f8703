"""Counts that describe each whole text, worked out for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from graphloom.llm.words import byte_values, chunks, range_hashes, repeats, runs, split_words

# Characters counted by each statistic that is a plain count of ASCII characters.
CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_lower": "abcdefghijklmnopqrstuvwxyz",
    "n_digits": "0123456789",
    "n_stops": ".,;:?",
    "n_exclamations": "!",
    "n_bars": "|",
}
COUNTS = [
    "n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", *CHARACTERS,
]


@cache
def _starts_character() -> np.ndarray:
    """Bytes that begin a character other than white space."""
    table = (np.arange(256) & 0xC0) != 0x80
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of True between each two offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All of :data:`COUNTS` for the texts in ``data``."""
    words = split_words(data, offsets)
    n = len(offsets) - 1
    owner = words.texts()
    out = {"n_words": np.diff(words.offsets)}
    out["word_chars"] = _per_text(_starts_character()[data], offsets)

    starts, ends = runs(data != 10, offsets)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[has_word], ends[has_word]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    _, extra = repeats(range_hashes(byte_values()[data], starts, ends), line_owner)
    out["n_lines"] = np.bincount(line_owner, minlength=n)
    out["n_dup_lines"] = np.bincount(line_owner[extra], minlength=n)

    hashes, first = words.windows(3)
    shared, _ = repeats(hashes, owner[first])
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[first[shared] + k] = True
    out["n_repeat_words"] = _per_text(covered, words.offsets)
    _, extra = repeats(words.hashes, owner)
    out["n_distinct_words"] = out["n_words"] - _per_text(extra, words.offsets)

    for name, characters in CHARACTERS.items():
        table = np.zeros(256, bool)
        table[list(characters.encode())] = True
        out[name] = _per_text(table[data], offsets)
    return out


def document_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(row, statistics)``, one row per row of ``docs``.

    ``row`` is a struct of the columns named in ``keep`` (by default all, whatever
    their names), ``statistics`` a struct of :data:`COUNTS`, all long.  A NULL or
    empty text has only zeros.  Words are runs without ASCII white space;
    ``word_chars`` counts their characters; lines end at line feeds and count if
    they hold a word; ``n_dup_lines`` counts lines equal to an earlier one;
    ``n_repeat_words`` counts words inside any three-word run that the text has
    at least twice.
    """
    keep = docs.columns if keep is None else keep
    types = StructType([StructField(c, LongType()) for c in COUNTS])
    schema = StructType([StructField("row", docs.select(*keep).schema), StructField("statistics", types)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts = batch.column(0), batch.column(1)
            parts = [count_texts(data, offsets) for _, _, data, offsets in chunks(texts)]
            if parts:
                columns = [pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in COUNTS]
                yield pa.RecordBatch.from_arrays([row, pa.StructArray.from_arrays(columns, COUNTS)], ["row", "statistics"])

    return docs.select(F.struct(*keep).alias("row"), F.col(text).cast("string").alias("text")).mapInArrow(count, schema)
