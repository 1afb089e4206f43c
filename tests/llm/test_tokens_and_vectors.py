"""Piece encoding, token alignment and hard negatives, against the public
libraries and plain Python models."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from partline.llm import alignment
from partline.llm.alignment import ByteTokens, PieceTokens, align_texts, count_links, merge
from partline.llm.bpe import Vocabulary
from partline.llm.hard_negatives import mine_hard_negatives
from partline.llm.links import store
from partline.llm.pieces import PieceDecoder, PieceEncoder, PieceModel, decode_pieces, encode_pieces

# Made-up texts: spaces in runs, marks, bytes without a piece, strings of special tokens.
TEXTS = [None, "", " ", "   two  spaces ", "a▁b", "the same text", "the same text", "tabs\tand\nlines\r\n", "naïve 中文 😀 \0",
         "<s> <unk> <0x0A> </s>", " " * 70 + "w", "word" * 3000, "the token of the tokenizer " * 500]


@pytest.fixture(scope="module")
def texts(spark):
    """Odd rows beside columns with the names that the results use."""
    rows = [(i if i else None, t, "kept", i) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "kept", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, block int").repartition(3)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(texts, path):
    known = SentencePieceProcessor(model_file=path)
    model = PieceModel(path)
    got = Counter((r.doc_id, tuple(r.token_ids), r.decoded) for r in decode_pieces(encode_pieces(texts, model), model).collect())
    want = Counter((r.doc_id, tuple(known.encode(r.text or "")), known.decode(known.encode(r.text or ""))) for r in texts.collect())
    assert got == want
    assert decode_pieces(encode_pieces(texts.limit(0), model), model).count() == 0


def test_pieces_of_random_texts_and_texts_of_random_pieces(path):
    known, model, rng = SentencePieceProcessor(model_file=path), PieceModel(path), random.Random(5)
    parts = [" ", "  ", "▁", "\n", "a", "the", "ing", " of", "é", "文", "😀", "\0", "12", ".", "<s>", "tion"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    got = PieceEncoder(model).encode(made)
    assert [memoryview(ids).cast("I").tolist() for ids in got] == known.encode(made)
    odd = [0, 1, 2, 259, 260, *range(3, 259, 5), *known.encode("a the 文")]
    ids = [rng.choices(odd, k=rng.randint(0, 9)) for _ in range(5000)]
    first = np.cumsum([0, *map(len, ids)])
    assert PieceDecoder(model).decode(np.array(sum(ids, [])), first) == [known.decode(i) for i in ids]


def groups_of(a_ends: list[int], b_ends: list[int]) -> list[tuple[range, range]]:
    """Token places between common ends."""
    cuts = sorted(set(a_ends) & set(b_ends))
    a, b = [0, *(a_ends.index(c) + 1 for c in cuts)], [0, *(b_ends.index(c) + 1 for c in cuts)]
    return [(range(*x), range(*y)) for x, y in zip(zip(a, a[1:]), zip(b, b[1:]))]


def test_merge_equals_common_ends(monkeypatch):
    monkeypatch.setattr(alignment, "LANE", 16)
    rng = random.Random(1)
    for _ in range(100):
        a, b, a_first, b_first, cuts, links, length = [], [], [0], [0], [], [], 0
        for _ in range(rng.randint(0, 5)):
            n, share = rng.randint(1, 300), rng.choice([0.1, 0.5, 0.9])
            x, y = (sorted({n} | {i for i in range(1, n) if rng.random() < share}) for _ in "ab")
            for p, q in groups_of(x, y):
                cuts.append((a_first[-1] + p.stop, b_first[-1] + q.stop))
                links += [(a_first[-1] + i, b_first[-1] + j) for i in p for j in q]
            a += [length + i for i in x]
            b += [length + i for i in y]
            length += n
            a_first.append(len(a))
            b_first.append(len(b))
        got = merge(*(np.array(v, np.int64) for v in (a, b, a_first, b_first)))
        assert list(zip(got.a_cuts.tolist(), got.b_cuts.tolist())) == cuts
        assert sorted(zip(got.a_links.tolist(), got.b_links.tolist())) == sorted(links)


def test_alignment_and_counts(spark, texts, path):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = ByteTokens(vocabulary), PieceTokens(path)
    surfaces = [t.surfaces() for t in both]
    rows, held = {}, Counter()
    for r in texts.collect():
        text = r.text or ""
        ids = [t.encode([text])[0] for t in both]
        whole = text and all(b"".join(s[i] for i in x) == b" " + text.encode() for s, x in zip(surfaces, ids))
        groups = [] if not whole else groups_of(*(np.cumsum([len(s[i]) for i in x]).tolist() for s, x in zip(surfaces, ids)))
        groups = [([ids[0][i] for i in p], [ids[1][j] for j in q]) for p, q in groups]
        links = [(a, b) for p, q in groups for a in p for b in q]
        held.update(set(links))
        rows[r.doc_id] = groups, links
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    got = count_links(store(align_texts(texts, *both), "alignment")).collect()
    assert len(got) == texts.count()
    for r in got:
        groups, links = rows[r.doc_id]
        assert r.groups == ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), len(links))
        assert r.count_sum == sum(held[x] for x in links) and r.n_best == sum(held[x] == best[x[0]] for x in links)
    assert not rows[4][1] and count_links(align_texts(texts.limit(0), *both)).count() == 0


def test_hard_negatives_equal_all_pairs(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, rng.randint(0, 3), [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(3000)]
    rows += [(i, i % 2, centres[0]) for i in range(3000, 3600)]
    odd = [(4000, None, centres[0]), (4001, 1, None), (4002, 1, [1.0, None]), (4003, 1, [math.nan]), (4004, 1, [math.inf]),
           (None, 1, centres[0]), (4005, 1, []), (4006, 1, [5.0]), (4100, 1, [0.0] * 6), rows[7], rows[7]]
    schema = "vec_id long, label int, embedding array<double>"
    made = spark.createDataFrame(rows + odd, schema).selectExpr("*", "0 as score", "'x' as id", "1 as rank")
    known = rows + [(4005, 1, []), (4006, 1, [5.0]), (4100, 1, [0.0] * 6)]
    ids, labels = np.array([r[0] for r in known]), np.array([r[1] for r in known])
    vectors = np.array([[math.floor(256 * x) for x in r[2]] + [0] * (6 - len(r[2])) for r in known])
    want = set()
    for k in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[k]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:5]:
            near = [j for j in order if labels[j] != labels[k] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            want |= {(ids[k], ids[p], i + 1, ids[j], scores[p], scores[j]) for i, j in enumerate(near)}
    got = [tuple(r) for r in mine_hard_negatives(made, made.vec_id % 100 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert mine_hard_negatives(made.limit(0), made.vec_id % 100 == 0).count() == 0
