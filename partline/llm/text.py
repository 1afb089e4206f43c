"""Texts of an Arrow batch as flat numpy arrays of words.

Working on the bytes of many texts at once keeps the per-word cost at a few
vector operations.  Words are runs of bytes other than ASCII white space; no
UTF-8 continuation byte is white space, so runs of bytes and of characters
agree.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partline.session import ship_with_tasks

T = TypeVar("T")

# Bytes worked on at once.  A longer text forms a slice of its own.
SLICE_BYTES = 1 << 20
# Texts held as Python strings at once, and their bytes.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 2000, 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of consecutive texts: 64-bit hash, position and owner of each."""

    hashes: np.ndarray   # uint64
    starts: np.ndarray   # first byte, from the start of the slice
    ends: np.ndarray     # byte after the last
    first: np.ndarray    # index of each text's first word; one more than texts


class Slice(NamedTuple):
    """Some consecutive texts of a batch."""

    row: int             # index of the first text in the batch
    data: np.ndarray     # bytes of all texts, uint8
    offsets: np.ndarray  # start of each text in ``data``; one more than texts


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Cut a string column (null: empty) into slices of bounded size."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-casing of A-Z, white space flags and a random value per byte."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    values = np.random.Generator(np.random.PCG64(7)).integers(
        0, 1 << 64, 256, dtype=np.uint64)
    return lower, space, values


# Powers made so far in this process, by the number of bits of their count.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if bits in _POWERS:
        return _POWERS[bits]
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up = np.full(1 << bits, _BASE, np.uint64)
    down = np.full(1 << bits, inverse, np.uint64)
    up[0] = down[0] = 1
    made = np.multiply.accumulate(up), np.multiply.accumulate(down)
    if bits <= 20:
        _POWERS[bits] = made
    return made


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, from one running polynomial sum."""
    up, down = _powers(max(len(data).bit_length(), 20))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_tables()[2][data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(part: Slice, lower: bool = False) -> Words:
    """Words of a slice, hashed; ``lower`` folds A-Z first."""
    fold, space, _ = _tables()
    data = fold[part.data] if lower else part.data
    gap = space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[part.offsets] = True
    inside = ~gap
    begins = inside.copy()
    begins[1:] &= gap[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= gap[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(span_hashes(data, starts, ends), starts, ends,
                 np.searchsorted(starts, part.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the index of each text's first.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts, words_in = np.diff(found.first), len(found.hashes)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    factors = _powers(20)[0]
    sums = np.zeros(words_in, np.uint64)
    for k in range(min(size, words_in)):
        sums[:words_in - k] += found.hashes[k:] * factors[k]
    # The sums of short texts ran on into the next text.
    short = np.flatnonzero((counts > 0) & (counts < size))
    at = found.first[short]
    sums[at] = 0
    for k in range(size - 1):
        more = counts[short] > k
        sums[at[more]] += found.hashes[at[more] + k] * factors[k]
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], runs)
    return mix(sums[at]), first


def once_per_worker(spark: SparkSession, build: Callable[..., T], *parts: object) -> Callable[[], T]:
    """A function for use in tasks that returns ``build(*parts)``, made once in
    each Python worker: what it learns in one task serves the next."""
    ship_with_tasks()
    shared = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps((build, parts))})

    def get() -> T:
        memory = shared.value
        if "made" not in memory:
            make, given = pickle.loads(memory.pop("recipe"))
            memory["made"] = make(*given)
        return memory["made"]

    return get


def joined(pieces: pa.Array, chosen: np.ndarray, first: np.ndarray) -> pa.Array:
    """Binary values, each made of consecutive ``chosen`` members of ``pieces``:
    value ``k`` takes those from ``first[k]`` up to ``first[k + 1]``.  Fails for
    a null or absent member."""
    parts = pieces.take(pa.array(chosen.astype(np.int64)))
    if parts.null_count:
        raise ValueError("an id stands for nothing in the vocabulary")
    _, ends, data = parts.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(chosen) + 1] if len(chosen) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends[first].astype(np.int32)), data or pa.py_buffer(b"")])


def map_column(rows: DataFrame, columns: Callable[[pa.Array], list], schema: str, id_col: str, col: str,
               at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """The id of every row beside what ``columns`` makes of another column, as
    Arrow arrays or lists.  ``schema`` declares the made columns.  Values are
    handed over in groups of ``at_once`` bytes; a larger value forms its own."""
    ship_with_tasks()
    source = rows.select(F.col(id_col).alias("doc_id"), F.col(col).alias("value"))
    declared = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {schema}"
    types = to_arrow_schema(StructType.fromDDL(declared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            while row < len(batch):
                few = batch.slice(row, TEXTS_AT_ONCE)
                sizes = np.cumsum(pc.fill_null(_size(few.column(1)), 0).to_numpy(zero_copy_only=False))
                few = few.slice(0, max(1, int(np.searchsorted(sizes, at_once, side="right"))))
                made = [c if isinstance(c, pa.Array) else pa.array(c, t.type)
                        for c, t in zip(columns(few.column(1)), list(types)[1:])]
                yield pa.RecordBatch.from_arrays([few.column(0), *made], schema=types)
                row += len(few)

    return source.mapInArrow(run, declared)


def _size(values: pa.Array) -> pa.Array:
    """Bytes of texts and binary values, members of lists."""
    return pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)


def map_texts(docs: DataFrame, columns: Callable[[list[str]], list[list]], schema: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row of ``docs`` beside what ``columns`` makes of its
    whole text (null: empty).  ``schema`` declares the made columns."""
    return map_column(docs, lambda texts: columns(texts.fill_null("").to_pylist()), schema, id_col, text_col)
