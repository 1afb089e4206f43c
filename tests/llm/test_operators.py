"""Corpus operators on small rows, against plain Python models."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from partline.llm import line_dedup, secrets, similar_sets
from partline.llm import near_duplicates as near_duplicates_module
from partline.llm.bpe import LONGEST, SPLIT, Encoder, Vocabulary, decode_ids, encode_texts
from partline.llm.decontamination import find_leaks, without_leaks
from partline.llm.grades import fit_grades, grade_documents
from partline.llm.licenses import build_rules, detect, scan_licenses
from partline.llm.line_dedup import dedup_lines
from partline.llm.links import components
from partline.llm.near_duplicates import near_duplicates, one_of_each
from partline.llm.repetition import repetition_rules
from partline.llm.sharding import balanced_shards
from partline.llm.url_filter import filter_urls, fit_url_model, labelled_urls

SCHEMA = "doc_id long, text string, note string"


def sentence(seed: int, n: int = 60) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, copies, near copies, a repeated row."""
    base = sentence(1)
    rows = [(1, base), (2, base), (3, base.replace(" ", "  ").upper()), (4, base + " more"), (4, base + " more"),
            (5, sentence(2)), (6, None), (7, ""), (8, " \n\t "), (9, "two words"), (10, "two words"), (11, "x"),
            (12, sentence(3, 40_000)), (13, "é" * 50 + "\n" + sentence(5) + "\n" + sentence(5)), (None, base), (None, None)]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(50, 50), (1, 0)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_near_duplicates(docs, nothing):
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    groups = {r.doc_id: r.component_id for r in got}
    assert groups == {None: None, **{i: i for i in range(5, 14)}, 1: 1, 2: 1, 3: 1, 4: 1, 10: 9}
    assert all(r.kept == (r.doc_id == r.component_id or r.doc_id is None) for r in got)
    assert {r.doc_id: r.n_shingles for r in got}[6] == 0
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_find_every_link(spark):
    """Edits at random, some on either side of the limit, against all pairs."""
    rng = random.Random(5)
    rows = []
    for i in range(240):
        words = sentence(i % 12, 70).split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(70)] = f"w{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 2]) for k in range(69)} for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: root(i) for i in sets}


def test_near_duplicates_fetch_no_sets_of_texts_with_only_phrases_in_common(spark, monkeypatch):
    """Their number grows with the square of the documents.  Made-up words."""
    compared = []

    def similar(pairs, sets, percent):
        compared.append(pairs.count())
        return similar_sets.similar(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates_module, "similar", similar)
    phrases = " ".join(f"p{k}" for k in range(180))
    rows = [(i, " ".join([phrases, *(f"w{i}x{k}" for k in range(140))])) for i in range(40)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i) for i in range(40)} and compared and not any(compared)


def test_near_duplicates_of_large_and_small_tables_agree(spark, monkeypatch):
    rng = random.Random(8)
    rows = []
    for i in range(90):
        words = sentence(i % 3, 70).split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(70)] = f"w{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    docs, found = spark.createDataFrame(rows, "doc_id long, text string"), []
    for paired in (0, 1000):
        monkeypatch.setattr(near_duplicates_module, "PAIRED", paired)
        found.append({r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=2).collect()})
    assert found[0] == found[1] and 3 < len(set(found[0].values())) < 90


def test_near_duplicates_compare_each_variant_of_a_text_with_one_hub(spark):
    """Tables of one large group have many hubs, and each member is in many tables."""
    rows = [(hub, node, node if node > 6 else 1, node > 6, 1) for hub in (1, 2, 3) for node in range(1, 10) if node != hub]
    rows += [(1, 10, 10, True, 1), (20, 1, 1, True, 20), (20, 21, 20, False, 20)]
    members = spark.createDataFrame(rows, "hub long, node long, group long, outside boolean, hub_group long")
    got = sorted(tuple(r) for r in near_duplicates_module._one_hub_per_group(members).collect())
    assert got == [(1, n, n if n > 6 else 1, n > 6) for n in range(2, 11)] + [(20, 1, 1, True), (20, 21, 20, False)]


def test_one_of_each(docs):
    left = one_of_each(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == {None: 2, **dict.fromkeys([1, 5, 6, 7, 8, 9, 11, 12, 13], 1)}


def test_line_dedup_equals_all_pairs(spark, nothing):
    rng = random.Random(9)
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = sentence(rng.randrange(8), 50).split()
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                words[rng.randrange(50)] = f"w{rng.randrange(10 ** 6)}"
            lines.append(rng.choice([" ".join(words), "the end", "", sentence(1000 + rng.randrange(10 ** 6), 8)]))
        rows.append((i, "\n".join(lines)))
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            w = line.split()
            tokens = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            if not any(100 * len(tokens & s) >= 80 * len(tokens | s) for s in seen if tokens):
                kept.append(line)
            if tokens:
                seen.append(tokens)
        want[i] = "\n".join(kept)
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert dedup_lines(nothing).count() == 0


def test_line_dedup_compares_no_lines_with_only_a_phrase_in_common(spark, monkeypatch):
    """Also where few counters tell rare tokens from frequent ones badly.  Made-up words."""
    compared = []

    def similar(pairs, sets, percent):
        compared.append(pairs.count())
        return similar_sets.similar(pairs, sets, percent)

    monkeypatch.setattr(line_dedup, "COUNTERS", 16)
    monkeypatch.setattr(line_dedup, "similar", similar)
    phrases = [" ".join(f"p{i}x{k}" for k in range(5)) for i in range(81)]
    lines = [(i, " ".join([phrases[i], *(f"w{i}x{k}" for k in range(40)), phrases[i + 1]])) for i in range(80)]
    got = dedup_lines(spark.createDataFrame(lines, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in got} == set(lines) and compared and not any(compared)


def test_line_dedup_keeps_rows_and_nulls(docs):
    got = dedup_lines(docs).collect()
    assert len(got) == docs.count() and {r.note for r in got} == {"kept"}
    assert {r.doc_id: r.text for r in got}[6] is None


def test_line_dedup_of_a_text_of_repeated_lines(spark):
    """The work grows with the lines, not with their square."""
    text = "\n".join(f"line {i % 150_000}" for i in range(300_000))
    [got] = dedup_lines(spark.createDataFrame([(1, text, ""), ], SCHEMA)).collect()
    assert got.lines_removed == 150_000 and got.text == text[:len(got.text)] and got.text.endswith("line 149999")


def test_bpe_equals_reference_and_round_trips(docs, nothing, vocabulary):
    ranks = {token: rank for rank, token in vocabulary.tokens.items()}
    known = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in got) == texts
    for r in got:
        ids = [int.from_bytes(r.token_ids[i:i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert ids == known.encode_ordinary(bytes(r.decoded).decode())
    assert encode_texts(nothing, vocabulary).count() == 0


def test_bpe_prefix_table_goes_on_from_a_prefix(vocabulary):
    table = Encoder(vocabulary).table
    whole = table.last_tokens("antidisestablishmentarianism")
    assert table.last_tokens("antidisestablishmentarianism", whole[:9]) == whole


def test_bpe_remembers_no_long_texts(vocabulary):
    encoder = Encoder(vocabulary)
    texts = [sentence(i, 5000) + "  " for i in range(5)] + ["x" * 50_000]
    assert b"".join(vocabulary.tokens[i] for i in memoryview(b"".join(encoder.encode(texts))).cast("I")) == "".join(texts).encode()
    assert max(map(len, [*encoder.known, *encoder.runs])) <= LONGEST


def test_leaks(spark, docs, nothing):
    item, other = sentence(70, 40), sentence(71, 25)
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    changed = item.split()
    changed[0] = "new"
    rows = [(1, f"{sentence(72)} {item.upper()} {sentence(73)}", ""), (2, sentence(74), ""), (3, " ".join(changed), ""),
            (4, " ".join(item.split()[:20]), ""), (5, f"{other} {item}", ""), (5, f"{other} {item}", ""), (6, None, "")]
    texts = spark.createDataFrame(rows, SCHEMA)
    found = Counter((r.doc_id, r.item_id, r.start_word) for r in find_leaks(texts, items).collect())
    assert found == {(1, 1, 60): 1, (3, 1, 0): 1, (5, 2, 0): 2, (5, 1, 25): 2}
    assert sorted(r.doc_id for r in without_leaks(texts, items).collect()) == [2, 4, 6]
    assert find_leaks(nothing, items).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == docs.count()


def test_leaks_with_one_word_repeated_at_the_end(spark):
    """Every passage at similarity 0.8 is found, also where its word counts differ most."""
    items = [(i, sentence(1000 + i, 40)) for i in range(100)]
    texts = [(i, " ".join(text.split()[:36] + ["same"] * 4), "") for i, text in items]
    found = find_leaks(spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 0.8) for i in range(100)]


def test_leaks_cut_by_either_end_of_a_document(spark):
    item = sentence(75, 30)
    words = item.split()
    texts = [(1, " ".join(words[3:]) + " " + sentence(76), ""), (2, sentence(76) + " " + " ".join(words[:-3]), "")]
    found = find_leaks(spark.createDataFrame(texts, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.start_word, r.n_words, r.similarity) for r in found) == [(1, 0, 27, 23 / 26), (2, 60, 27, 23 / 26)]


def test_repetition_counts(docs, nothing):
    for r in repetition_rules(docs).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        repeated = {i + k for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for k in range(5)}
        assert tuple(r.repetition)[:5] == (len(found), sum(map(len, found)), 0, len(lines) - len(set(lines)), len(repeated))
        assert r.note == "kept"
    assert repetition_rules(nothing).count() == 0


def test_licenses(spark, docs):
    # Made-up notices.
    rows = [(1, "Under the MIT License, or the GNU Lesser General Public License v2.1."), (2, "SPDX-License-Identifier: Apache-2.0"),
            (3, "commit licensee"), (4, "see mit\nlicense; MIT-LICENSE"), (5, None)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 2, 8, "gpl,mit")
    assert got[1].labels == "gpl,lgpl-2.1,mit" and got[2].labels == "apache-2.0" and got[2].score == 1.0
    assert (got[3].n_base, got[3].labels, got[3].score, got[3].first_word) == (0, "", 0.0, None)
    assert (got[4].n_words, got[4].n_base, got[5].n_words) == (5, 2, 0)
    assert scan_licenses(docs).count() == docs.count()


def spellings(pattern) -> set[str]:
    """All texts that a parsed pattern of words, options and digits matches (any digit: 7)."""
    made = {""}
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                ends = {chr(value)}
            case "SUBPATTERN":
                ends = spellings(value[3])
            case "BRANCH":
                ends = set().union(*map(spellings, value[1]))
            case "MAX_REPEAT":
                assert value[:2] == (0, 1)
                ends = {""} | spellings(value[2])
            case "IN":
                ends = {"7" if str(k) == "CATEGORY" else chr(v) for k, v in value}
            case "ASSERT":
                ends = {""}
        made = {a + b for a in made for b in ends}
    return made


def test_every_license_rule_finds_all_its_spellings():
    """Each holds the rule's keyword, and is detected in the strongest notice."""
    rules = build_rules()
    assert len(rules) > 500
    for rule in rules:
        for text in spellings(re._parser.parse(rule.pattern.pattern)):
            words = text.encode().split()
            assert rule.keyword in words, (rule, text)
            found = detect(b"spdx license identifier".split() + words)
            assert len(found) == 1 and found[0].score == 1.0, (rule, text, found)


def test_license_signatures():
    # Made-up notices.
    expected = {
        "SPDX-License-Identifier: MPL-2.0": {"mpl-2.0": 1.0}, "SPDX-License-Identifier: EPL-2.0": {"epl-2.0": 1.0},
        "SPDX-License-Identifier: ISC": {"isc": 1.0}, "SPDX-License-Identifier: Zlib": {"zlib": 1.0},
        "SPDX-License-Identifier: OFL-1.1": {"ofl-1.1": 1.0},
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR Vim": {"gpl-2.0": 1.0, "vim": 1.0},
        "license: CC-BY-NC-4.0": {"cc-by-nc": 0.8},
        "Licensed under either of Apache License, Version 2.0 or MIT.": {"apache-2.0": 0.95, "mit": 0.95},
        "Parts come with the GNU Lesser General Public Licence v2.1.": {"lgpl-2.1": 0.5},
        "Permission is hereby granted, free of charge, to any person": {"mit": 0.75},
        "Redistribution and use in source and binary forms, with or without": {"bsd": 0.75},
        "She studied at MIT, edits with Vim and runs Apache 2.": {},
    }
    for text, labels in expected.items():
        words = re.sub("[^a-z0-9]", " ", text.lower()).encode().split()
        assert {f.label: f.score for f in detect(words)} == labels, text


def test_license_phrases_repeated_in_a_long_text(spark):
    [got] = scan_licenses(spark.createDataFrame([(1, "the mit license applies " * 200_000, "")], SCHEMA)).collect()
    assert (got.n_words, got.n_base, got.first_word, got.last_word) == (800_000, 200_000, 1, 799_997)


def test_short_license_names(spark):
    # Made-up notices.
    rows = [(1, "licensed under the AGPL v3"), (2, "SPDX-License-Identifier: AGPL-3.0"), (3, "released under the Expat License"),
            (4, "distributed under the X11 license"), (5, "available under the PSF license")]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("agpl-3.0", 0.95), 2: ("agpl-3.0", 1.0), 3: ("mit", 0.95), 4: ("mit", 0.95), 5: ("psf-2.0", 0.95)}


def test_secrets(spark, docs):
    # Made-up credentials.
    text = "é api_key: 'abc123' token=ab PASSWORD = hunter22 AKIA" + "Q" * 16 + " " + "0a" * 12 + " ghp_" + "a1" * 18
    got = secrets.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.secrets] for r in got}
    assert found == {1: [("assign", "api_key: 'abc123"), ("assign", "PASSWORD = hunter22"), ("access", "AKIA" + "Q" * 16),
                         ("hex", "0a" * 12), ("git_token", "ghp_" + "a1" * 18), ("hex", "a1" * 18)], 2: []}
    assert secrets.find_secrets(docs).count() == docs.count()


def test_trigram_queries():
    assert secrets.TrigramIndex(["a", ""], set()).candidates(secrets.trigram_query("[0-9a-f]+")).all()
    index = secrets.TrigramIndex(["My PassWord", "pass", "token", ""], {b"pas", b"ass", b"ssw", b"swo", b"wor", b"ord", b"tok", b"oke", b"ken"})
    assert index.candidates(secrets.trigram_query("(password|token)[:=]")).tolist() == [True, False, True, False]


def test_grades_on_held_out_rows(spark):
    """Made-up ratings that one word of each text decides."""
    marks = ["awful", "plain", "lovely"]
    rows = [(i, f"{sentence(i, 30)} {marks[i % 3]}", i % 3) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_grades(frame.where("doc_id < 600"), frame.where("doc_id < 600").select("doc_id", "grade"))
    got = grade_documents(frame.where("doc_id >= 600"), model).collect()
    assert sum(round(r.expected_grade) == r.doc_id % 3 for r in got) > 0.95 * len(got)
    assert all((r.best_chance > 0.5) == (r.expected_grade > 1.5) for r in got if abs(r.best_chance - 0.5) > 0.2)


def test_grades_without_ratings(docs):
    model = fit_grades(docs, docs.selectExpr("doc_id", "cast(null as int) grade"))
    assert len({r.best_chance for r in grade_documents(docs, model).collect()}) == 1


def test_urls(spark):
    urls = ["https://WWW.example.com/en/1?x#y", "http://a.example.com/en/2", "https://b.test.com/fr", "ftp://x.net/es/", "https://net",
            "https://best-casino-bets.test/fr/7", "https://www.library.test/books/9", "no url", None]
    got = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                      fit_url_model(labelled_urls(spark))).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got[:4]] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/2", "example.com/en/", "block"),
        ("b.test.com", "/fr", "com/", "allow"), ("x.net", "/es/", "net/es/", "block")]
    assert [r.verdict for r in got[5:]] == ["block", "allow", "allow", "allow"]
    assert [(r.host, r.path) for r in got[7:]] == [("", ""), ("", "")]


def test_shards(docs, nothing):
    got = balanced_shards(docs, 4).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == texts
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert balanced_shards(nothing).count() == 0

