"""Benchmark passages in documents, against every window of every document."""

from __future__ import annotations

import random
from collections import Counter

from partline.llm.decontamination import find_leaks, without_leaks


def words(rng: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def shingles(text: list[str]) -> Counter:
    return Counter(tuple(text[i:i + 5]) for i in range(max(len(text) - 4, 1))) if text else Counter()


def best_window(text: list[str], item: list[str]) -> float:
    """Highest similarity of any window as long as the item.  A window cut by an
    end of the text counts if it is in line with a shared shingle, or lies
    between two that are closer than a fifth of the item."""
    wanted, best = shingles(item), 0.0
    if not shingles(text).keys() & wanted.keys():
        return best
    lines = sorted({i - j for i in range(max(len(text) - 4, 1)) for j in range(max(len(item) - 4, 1)) if text[i:i + 5] == item[j:j + 5]})
    near = {s for a, b in zip(lines, lines[1:]) if b - a <= max(len(item) - 4, 1) // 5 for s in range(a, b)} | {*lines}
    for start in near | {*range(len(text) - len(item) + 1)}:
        here = shingles(text[max(start, 0):max(start + len(item), 0)])
        shared = sum((here & wanted).values())
        best = max(best, shared / (sum(here.values()) + sum(wanted.values()) - shared))
    return best


def edited(rng: random.Random, item: list[str], edits: int) -> list[str]:
    """The item with some words replaced, inserted or left out, often at its ends."""
    text = list(item)
    for _ in range(edits):
        at = rng.choice([0, len(text) - 1, rng.randrange(len(text))])
        kind = rng.randrange(3)
        text[at:at + (kind != 1)] = words(rng, rng.randint(1, 2)) if kind != 2 else []
    return text


def test_equals_every_window_of_every_document(spark):
    rng = random.Random(4)
    items = [words(rng, n) for n in (3, 8, 9, 12, 20, 33, 58, 60, 60, 75, 120, 260) for _ in range(2)]
    texts = []
    for item in items:
        for edits in (0, 1, 1, 2, 2, 3, 4, 6):
            before, after = rng.choice([0, 0, 7, 40]), rng.choice([0, 0, 7, 40])
            texts.append(words(rng, before) + edited(rng, item, edits) + words(rng, after))
        cut = len(item) // rng.choice([6, 10, 20])
        texts += [item[cut:] + words(rng, 9), words(rng, 9) + item[:len(item) - cut]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    expected = {(d, i): round(s, 9) for d, t in enumerate(texts) for i, item in enumerate(items)
                if (s := best_window(t, item)) >= 0.8}
    found = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_words_inserted_while_both_ends_changed(spark):
    rng = random.Random(9)
    for n in (58, 60, 70):
        item = words(rng, n)
        text = words(rng, 20) + ["first"] + item[1:30] + ["two", "more"] + item[30:-1] + ["last"] + words(rng, 20)
        found = find_leaks(spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string"),
                           spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
        best = best_window(text, item)
        assert [round(r.similarity, 9) for r in found] == ([round(best, 9)] if best >= 0.8 else [])


def test_columns_with_clashing_names_stay(spark):
    item = " ".join(words(random.Random(3), 30))
    docs = spark.createDataFrame([(1, item, 5, 6, 7), (2, "clean text", 5, 6, 7), (3, None, 5, 6, 7)],
                                 "doc_id long, text string, leak int, key int, item_id int")
    kept = without_leaks(docs, spark.createDataFrame([(1, item, 8)], "item_id long, text string, words int"))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "clean text", 5, 6, 7), (3, None, 5, 6, 7)]
