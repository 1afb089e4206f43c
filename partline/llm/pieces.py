"""Encoding and decoding with a merge-type piece model over a table of prefixes.

The model merges characters of the whole text, with every space written as a
mark and one mark put before the text.  No piece has a mark after another
character, so words with the marks before them are encoded on their own.
"""

from __future__ import annotations

import codecs
import re
import struct
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
import sentencepiece.sentencepiece_model_pb2 as model_format

from partline.llm.prefix_table import PrefixTable
from partline.llm.text import joined, map_column, map_texts, once_per_worker

MARK = "▁"
# Characters of words whose encoding a Python worker remembers, and the longest
# word that it remembers.
REMEMBERED, LONGEST = 8_000_000, 100


class PieceModel:
    """Pieces, merge ranks and byte tokens of a model file.

    Only merge-type models with byte fallback that leave texts as they are, but
    for a mark before them, are supported; others raise ``ValueError``.
    """

    def __init__(self, path: str):
        # Named through its module, as the class itself cannot be sent to tasks.
        model, kinds = model_format.ModelProto(), model_format.ModelProto.SentencePiece
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        way = model.normalizer_spec
        normal = {i: p for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.pieces = {i: p.piece for i, p in normal.items()}
        order = {score: rank for rank, score in enumerate(sorted({p.score for p in normal.values()}, reverse=True))}
        self.ranks = {i: order[p.score] for i, p in normal.items()}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.unknown = model.trainer_spec.unk_surface if any(p.type == kinds.UNKNOWN for p in model.pieces) else ""
        single = {text for text in self.pieces.values() if len(text) == 1}
        if (model.trainer_spec.model_type != 2 or len(self.bytes) != 256 or way.precompiled_charsmap
                or way.remove_extra_whitespaces or not way.add_dummy_prefix or not way.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
                or not single.issuperset("".join(self.pieces.values()))
                or any(MARK in text.lstrip(MARK) for text in self.pieces.values())):
            raise ValueError(f"{path} is no plain merge model with byte fallback")
        self.surfaces: list[bytes] = [b""] * len(model.pieces)
        for i, text in self.pieces.items():
            self.surfaces[i] = text.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            self.surfaces[i] = bytes([byte])
        for i, piece in enumerate(model.pieces):
            if piece.type == kinds.UNKNOWN:
                self.surfaces[i] = self.unknown.encode()


class PieceEncoder:
    """Encodes texts with a piece model."""

    def __init__(self, model: PieceModel):
        self.table = PrefixTable(model.pieces, model.ranks)
        self.bytes = model.bytes
        self.letters = {text for text in model.pieces.values() if len(text) == 1}
        self.words = re.compile(f"{MARK}+[^{MARK}]*")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.table.pairs.clear()
        self.remembered = 0

    def _learn(self, words: set[str], known: dict[str, bytes]) -> None:
        """Add the encodings of new words to ``known``.  Characters without a
        piece stand as their bytes and part what is around them."""
        plain = {word for word in words if self.letters.issuperset(word)}
        for word, ids in self.table.encode_each(plain):
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word in words - plain:
            ids = []
            for has_piece, run in groupby(word, self.letters.__contains__):
                part = "".join(run)
                ids += (self.table.walk_back(self.table.last_tokens(part)) if has_piece
                        else map(self.bytes.__getitem__, part.encode()))
            known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts as little-endian unsigned 32-bit integers."""
        made = []
        for text in texts:
            if self.remembered > REMEMBERED:
                self._forget()
            words = self.words.findall(MARK + text.replace(" ", MARK)) if text else []
            new = set(words).difference(self.known)
            long = {word for word in new if len(word) > LONGEST}
            self._learn(new - long, self.known)
            self.remembered += sum(map(len, new - long))
            if long:
                once: dict[str, bytes] = {}
                self._learn(long, once)
                made.append(b"".join(once[word] if word in once else self.known[word] for word in words))
            else:
                made.append(b"".join(map(self.known.__getitem__, words)))
        return made


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """A replacement character for every byte that is no valid UTF-8."""
    return "�" * (error.end - error.start), error.end


def encode_pieces(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id and ``token_ids``, a list without
    begin or end tokens.  A null or empty text has none."""
    encoder = once_per_worker(docs.sparkSession, PieceEncoder, model)

    def encode(texts: list[str]) -> list[pa.Array]:
        ids = encoder().encode(texts)
        first = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(first, pa.array(np.frombuffer(b"".join(ids), "<i4")))]

    return map_texts(docs, encode, "token_ids array<int>", id_col, text_col)


class PieceDecoder:
    """Turns token ids back into texts."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.silent = np.array([not surface for surface in model.surfaces] or [False])
        self.marked = np.array([model.pieces.get(i, "").startswith(MARK) for i in range(len(model.surfaces))] or [False])
        codecs.register_error("each byte", _each_byte)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """Texts of consecutive ``ids``; text ``k`` has those from ``first[k]``
        up to ``first[k + 1]``."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError("an id stands for nothing in the model")
        # Begin and end tokens part the bytes around them.
        silent = np.flatnonzero(self.silent[ids])
        bounds = np.union1d(first, np.concatenate((silent, silent + 1)))
        parts = [part.decode("utf-8", "each byte") for part in joined(self.surfaces, ids, bounds).to_pylist()]
        at = np.searchsorted(bounds, first)
        # The mark before the first piece stands for no space of the text.
        heard = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        begin = heard[np.searchsorted(heard, first[:-1])]
        marked = begin < first[1:]
        marked[marked] = self.marked[ids[begin[marked]]]
        return ["".join(parts[a:b])[mark:] for a, b, mark in zip(at, at[1:], marked.astype(int))]


def decode_pieces(encoded: DataFrame, model: PieceModel, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The id, ``token_ids`` and the text they stand for, ``decoded``, without
    the space that encoding puts before a text.  Bytes that form no character
    become replacement characters, begin and end tokens nothing.  Ids unknown to
    the model fail the job; null counts as no ids."""
    decoder = once_per_worker(encoded.sparkSession, PieceDecoder, model)

    def decode(column: pa.Array) -> list:
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        first = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        ids = column.flatten()
        texts = decoder().decode(ids.to_numpy(zero_copy_only=False), first)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), ids), texts]

    return map_column(encoded, decode, "token_ids array<int>, decoded string", id_col, ids_col)
