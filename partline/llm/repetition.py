"""Quality rules from repetition: characters inside repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partline.llm.text import Slice, mix, shingles, slices, span_hashes, words
from partline.session import ship_with_tasks

# Most characters, in a hundred characters of words, that may lie inside
# repeated n-grams of each length in words.
MOST_REPEATED = {5: 25, 7: 22, 10: 20}
# Most characters, in a hundred, on lines that repeat an earlier line.
MOST_ON_REPEATED_LINES = 30
# Most symbols in a hundred words.
MOST_SYMBOLS = 30
SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "dup_line_chars", *(f"dup_{n}gram_chars" for n in MOST_REPEATED)]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the values that occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = flags[order[:-1][same]] = True
    return flags


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]


def _measure(part: Slice) -> list[np.ndarray]:
    found, data, texts = words(part), part.data, len(part.offsets) - 1
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    length = chars[found.ends] - chars[found.starts]
    owner = np.repeat(np.arange(texts), np.diff(found.first))
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))

    cuts = np.flatnonzero(data == 10)
    begins = np.union1d(cuts + 1, part.offsets[:-1])
    stops = np.append(begins[1:], len(data))
    line_of = np.searchsorted(part.offsets, begins, side="right") - 1
    stops = stops - (data[stops - 1] == 10) if len(data) else stops
    stops = np.maximum(stops, begins)
    full = np.searchsorted(found.starts, stops) > np.searchsorted(found.starts, begins)
    begins, stops, line_of = begins[full], stops[full], line_of[full]
    keys = mix(span_hashes(data, begins, stops) + line_of.astype(np.uint64))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    bounds = np.searchsorted(line_of, np.arange(texts + 1))

    grams, repeat_words = [], None
    for n in MOST_REPEATED:
        hashes, first = shingles(found, n)
        runs = np.diff(first)
        of = np.repeat(np.arange(texts), runs)
        starts = np.flatnonzero(_repeated(mix(hashes + of.astype(np.uint64))))
        at = found.first[of[starts]] + starts - first[of[starts]]
        edges = np.bincount(at, minlength=len(owner) + n + 1) - np.bincount(at + n, minlength=len(owner) + n + 1)
        inside = np.cumsum(edges)[:len(owner)] > 0
        if repeat_words is None:
            repeat_words = _per_text(inside, found.first)
        grams.append(_per_text(np.where(inside, length, 0), found.first))
    return [np.diff(found.first), _per_text(length, found.first), _per_text(symbol, part.offsets),
            _per_text(later, bounds), repeat_words,
            _per_text(np.where(later, chars[stops] - chars[begins], 0), bounds), *grams]


def _measured(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(batch.schema.get_field_index(text_col))):
            rows = batch.slice(part.row, len(part.offsets) - 1)
            counts = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in _measure(part)], _COUNTS)
            yield rows.append_column("repetition", counts)


def repetition_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``repetition`` of counts and two verdicts.

    Words are runs of characters other than ASCII white space.  The counts of
    each whole text: words and their characters; symbols; lines with a word
    that equal an earlier line, and their characters; words inside 5-word
    windows that occur more than once; and, for every length in
    ``MOST_REPEATED``, the characters of words inside repeated n-grams.

    ``base_failed``: fewer than 10 words, or over 20 % of them inside repeated
    5-word windows.  ``kept``: not failed, and within the limits at the top of
    this module.  A null text counts as empty and fails.  All rows and columns
    stay; a column named ``repetition`` is replaced.
    """
    ship_with_tasks()
    docs = docs.drop("repetition")
    counts = ", ".join(f"{c}: long" for c in _COUNTS)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        f"repetition struct<{counts}>"])
    out = docs.mapInArrow(lambda batches: _measured(batches, text_col), schema)
    r = F.col("repetition")
    failed = (r.n_words < 10) | (r.n_repeat_words * 100 > r.n_words * 20)
    kept = (~failed & (r.n_symbols * 100 <= r.n_words * MOST_SYMBOLS)
            & (r.dup_line_chars * 100 <= r.word_chars * MOST_ON_REPEATED_LINES))
    for n, most in MOST_REPEATED.items():
        kept &= r[f"dup_{n}gram_chars"] * 100 <= r.word_chars * most
    return out.withColumn("repetition", r.withField("base_failed", failed).withField("kept", kept))
