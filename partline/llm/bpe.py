"""Byte-level BPE encoding and decoding over a table of prefixes."""

from __future__ import annotations

import base64
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partline.llm.prefix_table import PrefixTable
from partline.llm.text import joined, map_column, map_texts, once_per_worker

# Pieces are encoded on their own: contractions, letters, digits and signs, each
# with the space before them, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters of text whose encoding a Python worker remembers, and the longest
# run that it remembers.
REMEMBERED, LONGEST = 12_000_000, 100


class Vocabulary:
    """Tokens of a rank file: one base64 token and its rank a line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}


class Encoder:
    """Encodes pieces and texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = {rank: token.decode("latin-1") for rank, token in vocabulary.tokens.items()}
        self.table = PrefixTable(tokens, {rank: rank for rank in tokens})
        self.pieces = regex.compile(SPLIT)
        self.loose = regex.compile(r" (?:\s|$)|\0")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}
        self.table.pairs.clear()
        self.remembered = 0

    def _learn(self, pieces: set[str], known: dict[str, bytes]) -> None:
        """Add the encodings of new pieces to ``known``."""
        data = {piece.encode().decode("latin-1"): piece for piece in pieces}
        for text, ids in self.table.encode_each(data):
            known[data[text]] = struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        """Encoding of a text cut into pieces at once; only short pieces are kept."""
        pieces = self.pieces.findall(text)
        new = set(pieces).difference(self.known)
        long = {piece for piece in new if len(piece) > LONGEST}
        self._learn(new - long, self.known)
        self.remembered += sum(map(len, new - long))
        if not long:
            return b"".join(map(self.known.__getitem__, pieces))
        once: dict[str, bytes] = {}
        self._learn(long, once)
        return b"".join(once[piece] if piece in once else self.known[piece] for piece in pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts as little-endian unsigned 32-bit integers.

        A space before a word starts a piece, so a text is cut there first and
        what stands between two such spaces is split into pieces only once.  A
        text with other white space after a space is cut as a whole.
        """
        made = []
        for text in texts:
            if self.remembered > REMEMBERED:
                self._forget()
            if self.loose.search(text):
                made.append(self._whole(text))
                continue
            cut = text.replace(" ", "\0 ").split("\0")
            new = set(cut).difference(self.runs)
            long = {run: self._whole(run) for run in new if len(run) > LONGEST}
            split = {run: self.pieces.findall(run) for run in new if len(run) <= LONGEST}
            self._learn(set().union(*split.values()).difference(self.known), self.known)
            get = self.known.__getitem__
            for run, pieces in split.items():
                self.runs[run] = b"".join(map(get, pieces))
                self.remembered += 2 * len(run)
            get = self.runs.__getitem__
            made.append(b"".join([long[run] if run in long else get(run) for run in cut] if long else map(get, cut)))
        return made


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id and a binary ``token_ids`` of
    little-endian unsigned 32-bit integers.  A null or empty text has none.
    Strings that look like special tokens are ordinary text."""
    encoder = once_per_worker(docs.sparkSession, Encoder, vocabulary)
    return map_texts(docs, lambda texts: [encoder().encode(texts)], "token_ids binary", id_col, text_col)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The id, ``token_ids`` and the bytes they stand for, ``decoded``.  Ids
    unknown to the vocabulary fail the job; null counts as no ids."""
    tokens = [vocabulary.tokens.get(i) for i in range(max(vocabulary.tokens, default=-1) + 1)]

    def decode(column: pa.Array) -> list[pa.Array]:
        column = column.fill_null(b"")
        ids = column.to_pylist()
        first = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)))
        return [column, joined(pa.array(tokens, pa.large_binary()), np.frombuffer(b"".join(ids), "<u4"), first)]

    return map_column(encoded, decode, "token_ids binary, decoded binary", id_col, ids_col)
