"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from partline.llm.links import store


def test_stages_keep_columns_and_encode_what_is_left(spark, small_root):
    source = docs = spark.read.parquet(f"{small_root}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, small_root), "pipeline-test")
        assert docs.columns == source.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert tokens.where("n_tokens > 0").count() == counts[-1]
    digests = docs.selectExpr("doc_id", "sha2(text, 256) text_sha256")
    assert digests.join(tokens, ["doc_id", "text_sha256"]).count() == counts[-1]


def test_odd_rows_and_columns_with_clashing_names(spark, small_root):
    """Made-up texts; the other columns have names that the operators use themselves."""
    text = " ".join(f"word{i} of{i}" for i in range(40))
    rows = [(1, text + "\nsome line of its own"), (2, text), (3, None), (4, ""), (None, " ".join(f"other{i}" for i in range(30))), (5, text[:150])]
    names = ["repetition", "lines_removed", "_row_key", "_gone", "_measured_text", "component_id", "kept", "leak", "key"]
    docs = spark.createDataFrame([(i, t, 0, *range(len(names))) for i, t in rows],
                                 "doc_id long, text string, n_chars long, " + ", ".join(f"{n} long" for n in names))
    for some in (docs, docs.limit(0)):
        left = some
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = store(stage(spark, left, small_root), "pipeline-test")
            assert left.columns == docs.columns
        got = {tuple(r[n] for n in names) for r in left.collect()}
        assert got == ({tuple(range(len(names)))} if some is docs else set())
        ids = {r.doc_id for r in left.collect()}
        assert ids == ({None, 1, 5} if some is docs else set())
        assert corpus_pipeline.STAGES[-1][1](spark, left, small_root).count() == len(ids)


def test_encoding_needs_one_python_worker_a_task(spark, small_root):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    tokens = corpus_pipeline.encode(spark, docs, small_root)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.n_tokens > 0 for r in tokens.collect()} == {1: True, 2: False}
