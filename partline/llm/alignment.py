"""Which tokens of two tokenizers cover the same text.

Both token sequences of a text cover the same bytes.  Where tokens of both end
together the text is cut, and the tokens between two cuts form a group: every
token of the one tokenizer there is linked with every token of the other.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from partline.llm.bpe import SPLIT, Vocabulary
from partline.llm.pieces import PieceModel
from partline.llm.text import joined, map_column, once_per_worker
from partline.session import ship_with_tasks

# Tokens of the first tokenizer after which a long text is merged as two.
LANE = 512
# Bytes of text aligned at once, which takes about 200 times as much memory.
BLOCK_BYTES = 1 << 20


class Tokenizer(Protocol):
    """A tokenizer whose tokens cover a space and the text after it."""

    def surfaces(self) -> list[bytes]:
        """The bytes that every token id stands for."""

    def encode(self, texts: list[str]) -> list[np.ndarray | list[int]]:
        """Token ids of texts, without special tokens."""


class ByteTokens:
    """Byte-level BPE with the ranks of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def surfaces(self) -> list[bytes]:
        return [self.vocabulary.tokens.get(i, b"") for i in range(max(self.vocabulary.tokens) + 1)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not hasattr(self, "library"):
            ranks = {token: rank for rank, token in self.vocabulary.tokens.items()}
            self.library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return [self.library.encode_ordinary(" " + text) for text in texts]

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary}


class PieceTokens:
    """Pieces of a model file, which is read once and sent along."""

    def __init__(self, path: str):
        self.table = PieceModel(path).surfaces
        with open(path, "rb") as file:
            self.model = file.read()

    def surfaces(self) -> list[bytes]:
        return self.table

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not hasattr(self, "library"):
            self.library = SentencePieceProcessor(model_proto=self.model)
        return self.library.encode(texts, num_threads=1)

    def __getstate__(self) -> dict:
        return {"table": self.table, "model": self.model}


class Merged(NamedTuple):
    """Cuts and links of many texts.  Tokens are counted through all texts."""

    a_cuts: np.ndarray   # tokens of the first tokenizer before each cut
    b_cuts: np.ndarray   # and of the second
    a_links: np.ndarray  # linked tokens of the first tokenizer
    b_links: np.ndarray  # and their partners


def _lanes(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens where merging starts: those of every text, and in long texts the
    next place after each ``LANE`` tokens where both tokenizers end a token."""
    at = np.setdiff1d(np.arange(LANE, len(a_ends), LANE), a_first)
    open_until = np.append(at[1:], len(a_ends))
    a, b = [a_first[:-1]], [b_first[:-1]]
    while len(at):
        here = np.searchsorted(b_ends, a_ends[at - 1])
        meets = b_ends[np.minimum(here, len(b_ends) - 1)] == a_ends[at - 1]
        a.append(at[meets])
        b.append(here[meets] + 1)
        on = ~meets & (at + 1 < open_until)
        at, open_until = at[on] + 1, open_until[on]
    a, order = np.unique(np.concatenate(a), return_index=True)
    return a, np.concatenate(b)[order]


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> Merged:
    """Merge the token ends of all texts in lockstep.

    Ends are byte offsets that grow through all texts; text ``k`` has the tokens
    from ``a_first[k]`` and ``b_first[k]`` on, at least one of each, and both
    sequences end together.  Every step moves one token on in each unfinished
    text, in the sequence that is behind, or in both after a cut.  A new token is
    linked with the other tokenizer's tokens since the last cut.
    """
    if len(a_first) < 2:
        none = np.zeros(0, np.int64)
        return Merged(none, none, none, none)
    a, b = _lanes(a_ends, b_ends, a_first, b_first)
    stop = np.append(a[1:], len(a_ends))
    a_cut, b_cut = a, b
    cuts: list[tuple[np.ndarray, np.ndarray]] = []
    # First tokens and their number on either side of rectangles of links; one side has one.
    links: list[tuple[np.ndarray, ...]] = [(a, b, np.ones_like(a), np.ones_like(b))]
    while len(a):
        x, y = a_ends[a], b_ends[b]
        both, a_behind = x == y, x < y
        a, b = a + (x <= y), b + (y <= x)
        if both.any():
            cuts.append((a[both], b[both]))
            a_cut, b_cut = np.where(both, a, a_cut), np.where(both, b, b_cut)
            on = ~(both & (a >= stop))
            if not on.all():
                a, b, a_cut, b_cut, stop, both, a_behind = (v[on] for v in (a, b, a_cut, b_cut, stop, both, a_behind))
        links.append((np.where(a_behind | both, a, a_cut), np.where(a_behind, b_cut, b),
                      np.where(a_behind | both, 1, a - a_cut + 1), np.where(a_behind, b - b_cut + 1, 1)))
    a_cuts, b_cuts = (np.sort(np.concatenate(side)) for side in zip(*cuts))
    a, b, a_many, b_many = (np.concatenate(side) for side in zip(*links))
    many = a_many * b_many
    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    a_links = np.repeat(a, many) + np.where(np.repeat(a_many, many) > 1, step, 0)
    b_links = np.repeat(b, many) + np.where(np.repeat(b_many, many) > 1, step, 0)
    return Merged(a_cuts, b_cuts, a_links, b_links)


def _kept(ids: np.ndarray, first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and first tokens of the chosen texts alone."""
    many = np.diff(first)
    return ids[np.repeat(texts, many)], np.concatenate(([0], np.cumsum(many[texts])))


def _place_type(pairs: int) -> np.dtype:
    """Numbers that can tell so many pairs apart."""
    return np.dtype("<u2" if pairs <= 1 << 16 else "<u4")


class Aligner:
    """Aligns the tokens of two tokenizers over groups of texts."""

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.tokenizers = first, second
        self.surfaces = [pa.array(t.surfaces(), pa.large_binary()) for t in self.tokenizers]
        self.lengths = [pc.binary_length(s).to_numpy() for s in self.surfaces]
        a, b = (range(len(s)) for s in self.surfaces)
        # Token ids as written within a side, at the end of a side, of a group and of a text.
        self.written = pa.array([b"%d," % i for i in a] + [b"%d|" % i for i in a]
                                + [b"%d," % i for i in b] + [b"%d;" % i for i in b] + [b"%d" % i for i in b], pa.large_binary())

    def _write(self, a: np.ndarray, b: np.ndarray, merged: Merged, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members of ``written`` that spell all groups, and how many stand
        before the end of each group."""
        a_cuts, b_cuts = merged.a_cuts, merged.b_cuts
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        a_codes, b_codes = a.copy(), b + 2 * len(self.surfaces[0])
        a_codes[a_cuts - 1] += len(self.surfaces[0])
        b_codes[b_cuts - 1] += len(self.surfaces[1])
        b_codes[b_first[1:] - 1] += len(self.surfaces[1])
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a_codes
        codes[np.arange(len(b)) + np.repeat(a_cuts, b_sizes)] = b_codes
        return codes, a_cuts + b_cuts

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Columns of ``align_texts`` but for the block."""
        texts = texts.fill_null("").cast(pa.large_string())
        plain = texts.to_pylist()
        ids, first = [], []
        whole = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        spaced = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
        for tokenizer, surfaces in zip(self.tokenizers, self.surfaces):
            made = tokenizer.encode(plain)
            first.append(np.cumsum([0, *map(len, made)]))
            ids.append(np.concatenate([np.zeros(0, np.int64), *made]).astype(np.int64))
            covered = joined(surfaces, ids[-1], first[-1]).cast(pa.large_binary())
            whole = whole & pc.equal(covered, spaced).to_numpy(zero_copy_only=False)
        (a, a_first), (b, b_first) = (_kept(i, f, whole) for i, f in zip(ids, first))
        merged = merge(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]), a_first, b_first)
        codes, ends = self._write(a, b, merged, b_first)

        def of_texts(values: np.ndarray) -> np.ndarray:
            """A number for each text: 0 for those without tokens."""
            full = np.zeros(len(plain), np.int64)
            full[whole] = values
            return full

        groups = np.searchsorted(merged.a_cuts, a_first, side="right")
        written = of_texts(np.diff(a_first + b_first))
        pairs, places = np.unique(a[merged.a_links] << 32 | b[merged.b_links], return_inverse=True)
        owner = np.searchsorted(a_first, merged.a_links, side="right") - 1
        order = np.argsort(owner, kind="stable")
        links = of_texts(np.bincount(owner, minlength=len(a_first) - 1))
        held = np.bincount(np.unique(owner * max(len(pairs), 1) + places) % max(len(pairs), 1), minlength=len(pairs))
        once = pa.array([0, len(pairs), *[len(pairs)] * (len(plain) - 1)], pa.int32())
        place = _place_type(len(pairs))
        starts = np.concatenate(([0], np.cumsum(links) * place.itemsize)).astype(np.int32)
        return [pa.array(of_texts(np.diff(a_first))), pa.array(of_texts(np.diff(b_first))), pa.array(of_texts(np.diff(groups))), pa.array(links),
                joined(self.written, codes, np.concatenate(([0], np.cumsum(written)))).cast(pa.string()),
                pa.Array.from_buffers(pa.binary(), len(plain), [None, pa.py_buffer(starts), pa.py_buffer(places[order].astype(place))]),
                pa.ListArray.from_arrays(once, pa.array(pairs)), pa.ListArray.from_arrays(once, pa.array(held))]


def align_texts(docs: DataFrame, first: Tokenizer, second: Tokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned tokens of every whole text, one row for each row of ``docs``:

    - ``n_a``, ``n_b``: tokens of the first and the second tokenizer,
    - ``n_groups``, ``n_links``: groups between cuts, and linked tokens in them,
    - ``groups``: their ids, as in ``a1,a2|b1;a3|b2,b3``,
    - ``block``, ``links``, ``pairs``, ``held``: what ``count_links`` reads.
      Texts worked on together form a block.  ``links`` holds the place of every
      link's id pair among the block's sorted ``pairs``, as unsigned integers of
      16 bits or, in a block of more pairs, 32.  One row of each block has the pairs (first id times 2**32, plus
      the second) and how many of its texts hold each; the others have none.

    Null and empty texts have no tokens, nor have those that the tokens of either
    tokenizer do not spell exactly.  Store the result before reading it twice:
    blocks may differ from run to run.
    """
    aligner = once_per_worker(docs.sparkSession, Aligner, first, second)
    blocks = [0]  # made so far by the task

    def align(texts: pa.Array) -> list[pa.Array]:
        blocks[0] += 1
        block = TaskContext.get().partitionId() << 32 | blocks[0]
        return [*aligner().align(texts), pa.array(np.full(len(texts), block))]

    return map_column(docs, align, "n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
                      "pairs array<long>, held array<long>, block long", id_col, text_col, BLOCK_BYTES)


def count_links(aligned: DataFrame) -> DataFrame:
    """Compare every text's links with the whole corpus.

    An id pair counts once for every text that holds it linked.  ``count_sum``
    adds the counts of a row's links; ``n_best`` is the number of links whose
    count is the highest of any pair with the same first id.  These replace
    ``block``, ``links``, ``pairs`` and ``held``; other columns stay.

    Only the distinct pairs of each block are shuffled, so a pair that all texts
    hold costs one row a block.
    """
    held = (aligned.where(F.size("pairs") > 0)
            .select(F.col("block").alias("home"), F.explode(F.arrays_zip("pairs", "held")).alias("p")).select("home", "p.*"))
    counts = held.groupBy("pairs").agg(F.sum("held").alias("count"))
    same_first = Window.partitionBy(F.shiftright("pairs", 32))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_first))
    known = held.select("home", "pairs").join(counts, "pairs")
    rows = aligned.drop("pairs", "held")
    others = rows.drop("block", "links").schema
    names = others.names
    declared = StructType([*others, *StructType.fromDDL("n_best long, count_sum long")])
    types = to_arrow_schema(declared)
    ship_with_tasks()

    def look_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pairs")
        links = texts["links"].combine_chunks()
        place = _place_type(len(pairs))
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(links).to_numpy() // place.itemsize)))
        places = np.frombuffer(b"".join(links.to_pylist()), place)
        sums = [np.concatenate(([0], np.cumsum(pairs[name].to_numpy().astype(np.int64)[places])))[ends] for name in ("best", "count")]
        return pa.Table.from_arrays([*(texts[name] for name in names), *(pa.array(np.diff(s)) for s in sums)], schema=types)

    return rows.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(look_up, declared)
