"""Search: the exact first page must equal a brute-force ranking that pairs
every query with every posting of its terms."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from partline.operators import search
from partline.plans import catalog_jobs, search_jobs
from tests.oracle import spark_rows


def brute_match(docs, queries, field="p"):
    scored = search.bm25(search.build_postings(docs, [field]), search.field_stats(docs, [field]),
                         queries, [field]) \
        .groupBy("query", "doc_id").agg(F.sum("score").alias("score")) \
        .filter(F.col("score") > 0)
    return search.first_page(scored)


def brute_catalog(docs, queries, fields=search.OFFER_FIELDS):
    active = docs.filter(F.col("status") == 1)
    sub = search.substring_hits(active, queries, fields).distinct() \
        .select("query", "doc_id", F.lit(1.0).alias("score"))
    tok = search.bm25(search.build_postings(docs, fields), search.field_stats(docs, fields),
                      queries, fields) \
        .join(active.select("doc_id"), "doc_id", "left_semi").select("query", "doc_id", "score")
    base = sub.unionByName(tok).groupBy("query", "doc_id") \
        .agg(F.sum("score").alias("base")).filter(F.col("base") > 0)
    scored = base.join(search.boost_exact(active, queries), ["query", "doc_id"], "left") \
        .select("query", "doc_id",
                (F.col("base") * F.coalesce(F.col("weight"), F.lit(1))).alias("score"))
    return search.first_page(scored)


def same(a, b):
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


@pytest.mark.parametrize("common", [1, 3, search.COMMON_TERM_DOCS])
def test_match_search_equals_brute_force(spark, odd_root, common):
    docs = catalog_jobs.house_catalog_build(spark, odd_root)
    queries = search_jobs._queries(spark, odd_root)
    fast = search.ranked_first_page(search.term_scores(docs, ["p"]), queries, ["p"],
                                    common_docs=common)
    same(fast, brute_match(docs, queries))


@pytest.mark.parametrize("common", [1, search.COMMON_TERM_DOCS])
def test_catalog_search_equals_brute_force(spark, odd_root, common, monkeypatch):
    docs = catalog_jobs.house_catalog_build(spark, odd_root)
    queries = search_jobs._queries(spark, odd_root)
    monkeypatch.setattr(search, "COMMON_TERM_DOCS", common)
    active = docs.filter(F.col("status") == 1)
    sub = search.substring_hits(active, queries, search.OFFER_FIELDS).distinct() \
        .select("query", "doc_id", F.lit(1.0).alias("score"))
    fast = search.ranked_first_page(
        search.term_scores(docs, search.OFFER_FIELDS), queries, search.OFFER_FIELDS,
        eligible=active.select("doc_id"), extra=sub,
        boosts=search.boost_exact(active, queries), common_docs=common)
    same(fast, brute_catalog(docs, queries))


def test_made_up_queries_hit_boosts_and_substrings(spark):
    # Made-up documents and queries for the test.
    docs = spark.createDataFrame(
        [("1", "LM358N", "LM358N-TR", "OP AMP", "TI", 1),
         ("2", "LM358D", "LM358D-TR", "OP AMP DUAL", "TI", 1),
         ("3", "NE555", "NE555-TR", "TIMER", "ST", 1),
         ("4", "LM358N", "X", "OP AMP", "TI", 0)],
        "doc_id string, p string, pro_sup_sno string, pro_name string, pro_maf string, status int")
    docs = docs.withColumn("pro_sno_md5", F.md5("p")).withColumn("pro_sup_sno_md5", F.md5("pro_sup_sno")) \
        .withColumn("pro_maf_md5", F.md5("pro_maf"))
    queries = spark.createDataFrame([("LM358N",), ("TR",), ("58",), ("TI",)], "query string")
    fast = search.catalog_search(docs, queries)
    same(fast, brute_catalog(docs, queries))
    top = {(r.query, r.rank): r.doc_id for r in fast.collect()}
    assert top[("LM358N", 1)] == "1"
    assert ("LM358N", 3) not in top or top[("LM358N", 3)] != "4"


def test_token_score_formula_in_plain_python(spark, small_root):
    """BM25 with k1 = 1.2 and b = 0.75 over the analysed part numbers,
    computed in Python from the analysed tokens, gives the same first pages."""
    import math
    from collections import Counter, defaultdict
    docs = catalog_jobs.house_catalog_build(spark, small_root)
    queries = search_jobs._queries(spark, small_root)
    tokens = defaultdict(list)
    for r in search.analyze_fields(docs, ["p"]).collect():
        tokens[r.doc_id].append((r.position, r.token))
    all_ids = [r.doc_id for r in docs.select("doc_id").collect()]
    toks = {d: [t for _, t in sorted(tokens.get(d, []))] for d in all_ids}
    n_docs = len(all_ids)
    avg = sum(len(t) for t in toks.values()) / n_docs
    df = Counter(t for ts in toks.values() for t in set(ts))
    qtoks = {r.query: set(r.terms) for r in queries.select(
        "query", search.analyze("query").alias("terms")).collect()}
    want = []
    for q, terms in qtoks.items():
        scored = []
        for d, ts in toks.items():
            tf = Counter(ts)
            score = sum(math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                        * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(ts) / avg))
                        for t in terms if tf[t])
            if score > 0:
                scored.append((-round(score, 6), d))
        for rank, (neg, d) in enumerate(sorted(scored)[:20], start=1):
            want.append((q, rank, d, -neg))
    got = [(r.query, r.rank, r.doc_id, r.score) for r in search.match_search(docs, queries).collect()]
    assert sorted(got) == sorted(want)


def test_analysis_examples(spark):
    texts = ["JANTX/2N23333A/UB", "贴片ab", "ＬＭ３５８（ＤＲ）－ＴＲ", "Crème brûlée·Øl", "a_b c　d", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.tokens for r in df.select(search.analyze("t").alias("tokens")).collect()]
    assert got[0] == ["JANTX", "2N23333A", "UB"]
    assert got[1] == ["贴", "片", "AB"]
    assert got[2] == ["ＬＭ３５８", "ＤＲ", "ＴＲ"]
    assert got[3] == ["CREME", "BRULEE", "OL"]
    assert got[4] == ["A_B", "C", "D"]
    assert got[5] == [] and got[6] == []


def test_pages_of_any_size_and_depth_make_up_the_whole_ranking(spark, small_root):
    docs = search_jobs._house(spark, small_root)
    asked = spark.read.parquet(f"{small_root}/search_requests.parquet")
    queries = search.query_table(asked.withColumnRenamed("keyword", "keywords"))
    hits = search.catalog_hits(docs, queries).collect()
    ranking = {}
    for h in sorted(hits, key=lambda h: (-h.score, h.doc_id)):
        ranking.setdefault(h.query, []).append((h.doc_id, h.score))
    first = {(r.query, r["rank"]): (r.doc_id, r.score) for r in search.catalog_search(docs, queries).collect()}
    assert first == {(q, i + 1): hit for q, found in ranking.items() for i, hit in enumerate(found[:20])}
    got = {}
    for r in search_jobs.search_request_pages(spark, small_root).collect():
        assert (r.request_id, r["rank"]) not in got
        got[r.request_id, r["rank"]] = (r.doc_id, r.score, r.total_hits)
    want = {}
    for r in asked.collect():
        query = (r.keyword or "").strip()
        size = r.per_page if r.per_page and r.per_page > 0 else 20
        start = ((r.page if r.page and r.page > 0 else 1) - 1) * size
        found = ranking.get(query, [])
        want |= {(r.request_id, start + i + 1): (*hit, len(found)) for i, hit in enumerate(found[start:start + size])}
    assert want and got == want


def test_hits_far_beyond_the_last_rank_asked_for_are_counted_not_listed(spark, small_root, monkeypatch):
    monkeypatch.setattr(search, "COMMON_TERM_DOCS", 1)
    monkeypatch.setattr(search, "ID_BEGINNING", 14)
    docs = search_jobs._house(spark, small_root)
    queries = search_jobs._queries(spark, small_root)
    rankings = []
    for asked in (queries, queries.withColumn("last", F.lit(3))):
        found = {}
        for h in sorted(search.catalog_hits(docs, asked).collect(), key=lambda h: (-h.score, h.doc_id)):
            found.setdefault(h.query, []).append((h.doc_id, h.score, h.total_hits))
        rankings.append(found)
    every, some = rankings
    assert all(n == len(hits) for hits in every.values() for _, _, n in hits)
    assert {q: hits[:3] for q, hits in some.items()} == {q: hits[:3] for q, hits in every.items()}
    assert sum(map(len, some.values())) < sum(map(len, every.values()))


def test_patterns_equal_a_scan_with_regular_expressions(spark):
    rng = random.Random(4)
    values = ["".join(rng.choices(["A", "B", "1", "12", "2", "-", "30", "\\E", "é"], k=rng.randint(0, 7))) for _ in range(300)]
    docs = spark.createDataFrame([(f"{i:03}", v or None, rng.choice(values)) for i, v in enumerate(values)],
                                 "doc_id string, p string, pro_sup_sno string")
    asked = sorted({v[k:k + n] for v in values for k in (0, 1, 2) for n in (1, 2, 3, 5)} - {""}) + ["A" * 300]
    rows = docs.collect()
    want = {}
    for query in asked:
        pattern = re.compile("".join(f"{run[0]}[0-9]*" if run[0] in "0123456789" else re.escape(run)
                                     for run in re.findall("[0-9]+|[^0-9]+", query)))
        ids = [r.doc_id for r in rows if any(v and pattern.search(v) for v in (r.p, r.pro_sup_sno))]
        if ids:
            want[query] = (len(ids), ids[:20])
    got = search.pattern_search(docs, spark.createDataFrame([(q,) for q in asked], "query string"))
    assert {r.query: (r.n_hits, r.first_ids) for r in got.collect()} == want
    assert "NestedLoop" not in got._jdf.queryExecution().toString()
