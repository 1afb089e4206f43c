"""Batch search: answer a whole table of queries in one job.

Token search ranks with BM25 (k1 = 1.2, b = 0.75) over postings joined on
the term; substring search joins queries to documents through their rarest
shared trigram and verifies the candidates; exact-match boosts are
equi-joins on stored MD5 keys.  Only the first page of each query survives
the final window, which Spark plans as a per-partition group limit before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partline.functions.analysis import analyze
from partline.functions.text import trim_unicode

OFFER_FIELDS = ["p", "pro_sup_sno", "pro_name", "pro_maf"]
K1, B = 1.2, 0.75
PAGE_SIZE = 20
# Values longer than this are not searchable by substring.
MAX_SUBSTRING_FIELD = 256
# Weights of exact matches on the part number, supplier part number and maker.
EXACT_BOOSTS = (("pro_sno_md5", 4), ("pro_sup_sno_md5", 3), ("pro_maf_md5", 2))
# A term in more documents than this is ranked per set of such terms rather
# than joined to every query holding it.
COMMON_TERM_DOCS = 100
# Characters of a document id by which equal scores are counted: at most a
# thousand of the 14-digit ids share them.
ID_BEGINNING = 11
# Buckets each common-term set is ranked in before its final top list.
TOP_K_BUCKETS = 64


def query_table(search_log: DataFrame) -> DataFrame:
    """Distinct logged keywords, white space trimmed, empty ones dropped."""
    q = search_log.select(trim_unicode("keywords").alias("query"))
    return q.filter(F.col("query").isNotNull() & (F.col("query") != "")).distinct()


def field_values(docs: DataFrame, fields: list[str]) -> DataFrame:
    """Long form ``(doc_id, field, value)`` of the searchable fields."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                      for f in fields])
    return docs.select("doc_id", F.inline(pairs))


def analyze_fields(docs: DataFrame, fields: list[str] = OFFER_FIELDS) -> DataFrame:
    """``(doc_id, field, position, token)`` for every token of every field."""
    v = field_values(docs, fields)
    return v.select("doc_id", "field", F.posexplode(analyze("value"))
                    .alias("position", "token")) \
            .select("doc_id", "field", F.col("position").cast("int"), "token")


def build_postings(docs: DataFrame, fields: list[str] = OFFER_FIELDS) -> DataFrame:
    """``(field, term, doc_id, tf, field_len)`` of the analysed fields."""
    v = field_values(docs, fields).withColumn("_t", analyze("value"))
    v = v.select("doc_id", "field", F.size("_t").cast("int").alias("field_len"),
                 F.explode("_t").alias("term"))
    return v.groupBy("field", "term", "doc_id", "field_len") \
            .agg(F.count("*").cast("int").alias("tf")) \
            .select("field", "term", "doc_id", "tf", "field_len")


def field_stats(docs: DataFrame, fields: list[str] = OFFER_FIELDS) -> DataFrame:
    """Per field: document count and mean token count over all documents."""
    v = field_values(docs, fields).withColumn("_len", F.size(analyze("value")))
    return v.groupBy("field").agg(F.count("*").alias("n_docs"),
                                  F.avg("_len").alias("avg_len"))


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct analysed tokens of every query."""
    return queries.select("query", F.explode(F.array_distinct(analyze("query")))
                          .alias("term"))


def bm25(postings: DataFrame, stats: DataFrame, queries: DataFrame,
         fields: list[str]) -> DataFrame:
    """``(query, doc_id, field, score)`` for every matching document field.

    Statistics are global per field; the one-row-per-field stats table is
    broadcast (its size is the number of fields).
    """
    p = postings.filter(F.col("field").isin(*fields))
    dfreq = p.groupBy("field", "term").agg(F.count("*").alias("n"))
    qt = query_terms(queries)
    hits = qt.join(p, "term").join(dfreq, ["field", "term"]) \
             .join(F.broadcast(stats), "field")
    n, df_ = F.col("n_docs"), F.col("n")
    idf = F.log(1 + (n - df_ + 0.5) / (df_ + 0.5))
    tf = F.col("tf")
    norm = tf + K1 * (1 - B + B * F.col("field_len") / F.col("avg_len"))
    part = idf * tf * (K1 + 1) / norm
    return hits.groupBy("query", "doc_id", "field").agg(F.sum(part).alias("score"))


def first_page(scored: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Top ``size`` documents per query by rounded score, then doc_id."""
    s = scored.withColumn("score", F.round("score", 6))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id"))
    return s.withColumn("rank", F.row_number().over(w)) \
            .filter(F.col("rank") <= size) \
            .select("query", F.col("rank").cast("int"), "doc_id", "score")


def term_scores(docs: DataFrame, fields: list[str]) -> DataFrame:
    """``(field, term, doc_id, s, n)``: the BM25 contribution ``s`` of every
    posting and the document frequency ``n`` of its term in that field.

    A query's score on a document is the sum of ``s`` over the query's
    distinct terms, so it needs no per-query statistics.  The one-row-per-
    field stats table is broadcast (its size is the number of fields).
    """
    postings = build_postings(docs, fields)
    stats = field_stats(docs, fields)
    dfreq = postings.groupBy("field", "term").agg(F.count("*").alias("n"))
    n_docs, n = F.col("n_docs"), F.col("n")
    idf = F.log(1 + (n_docs - n + 0.5) / (n + 0.5))
    tf = F.col("tf")
    norm = tf + K1 * (1 - B + B * F.col("field_len") / F.col("avg_len"))
    return postings.join(dfreq, ["field", "term"]).join(F.broadcast(stats), "field") \
        .select("field", "term", "doc_id", (idf * tf * (K1 + 1) / norm).alias("s"), "n")


def _candidates_and_sets(scores: DataFrame, queries: DataFrame, fields: list[str], eligible: DataFrame | None,
                         extra: DataFrame | None, boosts: DataFrame | None,
                         common_docs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The parts of a ranking, as :func:`ranked_first_page` describes them:
    each query's candidates with their exact scores and whether they also hold
    a ``common`` term, the queries' sets of common terms, and the scores of all
    documents of each set."""
    s = scores if eligible is None else scores.join(eligible, "doc_id", "left_semi")
    vocab = scores.groupBy("field", "term").agg(F.max("n").alias("n"))
    qt = query_terms(queries).join(vocab.filter(F.col("field").isin(*fields)), "term")
    rare_q = qt.filter(F.col("n") <= common_docs).select("query", "field", "term")
    common_q = qt.filter(F.col("n") > common_docs).select("query", "field", "term")
    rare_hits = rare_q.join(s, ["field", "term"]).select("query", "doc_id", "s")
    cand = rare_hits.select("query", "doc_id")
    if extra is not None:
        cand = cand.unionByName(extra.select("query", "doc_id"))
    if boosts is not None:
        cand = cand.unionByName(boosts.select("query", "doc_id"))
    cand = cand.distinct()
    common_hits = cand.join(common_q, "query").join(s, ["field", "term", "doc_id"]) \
        .select("query", "doc_id", "s")
    parts = rare_hits.withColumn("common", F.lit(False)).unionByName(common_hits.withColumn("common", F.lit(True)))
    if extra is not None:
        parts = parts.unionByName(extra.select("query", "doc_id", F.col("score").alias("s"), F.lit(False).alias("common")))
    exact = parts.groupBy("query", "doc_id").agg(F.sum("s").alias("base"), F.max("common").alias("common"))
    if boosts is not None:
        exact = exact.join(boosts, ["query", "doc_id"], "left") \
            .withColumn("base", F.col("base") * F.coalesce(F.col("weight"), F.lit(1)))
    exact = exact.select("query", "doc_id", F.col("base").alias("score"), "common")

    sets = common_q.groupBy("query").agg(
        F.to_json(F.array_sort(F.collect_set(F.struct("field", "term")))).alias("set_key"))
    set_terms = sets.select("set_key").distinct().select(
        "set_key", F.inline(F.from_json("set_key", "array<struct<field:string,term:string>>")))
    set_scores = set_terms.join(s, ["field", "term"]).groupBy("set_key", "doc_id") \
        .agg(F.round(F.sum("s"), 6).alias("score"))
    return exact, sets, set_scores


def ranked_first_page(scores: DataFrame, queries: DataFrame, fields: list[str],
                      eligible: DataFrame | None = None, extra: DataFrame | None = None,
                      boosts: DataFrame | None = None, size: int = PAGE_SIZE,
                      common_docs: int = COMMON_TERM_DOCS) -> DataFrame:
    """First page per query of ``(sum of term scores + extra) * boost``, exact.

    Any query term may match, so pairing every query with every posting of
    its terms grows with queries times postings of frequent terms.  Instead:

    * **Candidates** of a query are the documents holding one of its rare
      terms (in at most ``common_docs`` documents), plus the documents in
      ``extra`` (``query, doc_id, score`` added to the base) and ``boosts``
      (``query, doc_id, weight`` multiplying it).  Each gets its exact score,
      its common terms looked up by ``(field, term, doc_id)``.
    * Every other document scores the sum over the query's **common** terms
      only, which depends on that set of terms alone.  Each distinct set is
      ranked once; its top ``M`` documents (``M`` = ``size`` plus the most
      candidates any query has among that set's documents) hold the best
      non-candidates of every query with that set.

    Only ``eligible`` documents (``doc_id``) can be hits; statistics come
    from all documents.
    """
    exact, sets, set_scores = _candidates_and_sets(scores, queries, fields, eligible, extra, boosts, common_docs)
    # A candidate among a set's top scores at least as much in the exact part,
    # so the top ``size`` of each set always fill the page.
    depth = size
    # Two phases, so a set shared by most documents is not ranked in one
    # task: the top ``depth`` of each (set, document-hash bucket), then the
    # top ``depth`` of those.  The overall top is always among them.
    order = [F.col("score").desc(), F.col("doc_id")]
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(TOP_K_BUCKETS))
    w1 = Window.partitionBy("set_key", "_bucket").orderBy(*order)
    local = set_scores.withColumn("_bucket", bucket) \
        .withColumn("_rn", F.row_number().over(w1)).filter(F.col("_rn") <= depth)
    w = Window.partitionBy("set_key").orderBy(*order)
    top = local.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= depth)
    fill = sets.join(top, "set_key").select("query", "doc_id", "score") \
        .join(exact, ["query", "doc_id"], "left_anti")
    return first_page(exact.drop("common").unionByName(fill).filter(F.col("score") > 0), size)


def match_search(docs: DataFrame, queries: DataFrame, field: str = "p",
                 scores: DataFrame | None = None) -> DataFrame:
    """First page of BM25 token matches of every query on one field."""
    scores = term_scores(docs, [field]) if scores is None else scores
    return ranked_first_page(scores, queries, [field])


def _grams(value, size: int = 3):
    """Distinct runs of ``size`` characters; none in a shorter value."""
    starts = F.when(F.length(value) >= size, F.sequence(F.lit(1), F.length(value) - size + 1))
    return F.array_distinct(F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substring(value, i, size)))


def searchable_values(docs: DataFrame, fields: list[str], max_len: int = MAX_SUBSTRING_FIELD) -> DataFrame:
    """``(doc_id, field, value)`` of the values that a substring can be found in."""
    return field_values(docs, fields).filter(F.length("value").between(1, max_len))


def holding(values: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query, doc_id, field)`` where a value contains the query, case kept.

    A query of three or more characters can only occur in a value holding
    each of its trigrams, so it is joined to the values through its rarest
    trigram and the candidates are verified with ``contains``.  A shorter
    query is itself such a run of characters, so it is joined to equal ones.
    """
    grams = values.select("doc_id", "field", "value", F.explode(_grams(F.col("value"))).alias("gram"))
    gram_freq = grams.groupBy("gram").agg(F.count("*").alias("_cnt"))
    qg = queries.select("query", F.explode(_grams(F.col("query"))).alias("gram")).join(gram_freq, "gram")
    best = qg.groupBy("query").agg(F.min_by("gram", F.struct("_cnt", "gram")).alias("gram"))
    long_hits = best.join(grams, "gram").filter(F.col("value").contains(F.col("query")))
    short = F.concat(_grams(F.col("value"), 1), _grams(F.col("value"), 2))
    short_hits = values.select("doc_id", "field", F.explode(short).alias("query")).join(
        queries.filter(F.length("query") < 3).select("query"), "query")
    return long_hits.select("query", "doc_id", "field").unionByName(short_hits.select("query", "doc_id", "field"))


def substring_hits(docs: DataFrame, queries: DataFrame, fields: list[str],
                   max_len: int = MAX_SUBSTRING_FIELD) -> DataFrame:
    """``(query, doc_id, field)`` where the query is a case-sensitive
    substring of the stored field value (values over ``max_len`` never)."""
    return holding(searchable_values(docs, fields, max_len), queries)


def _counted(hits: DataFrame) -> DataFrame:
    """Per query: number of documents found and the 20 smallest ids."""
    hits = hits.select("query", "doc_id").distinct()
    counts = hits.groupBy("query").agg(F.count("*").alias("n_hits"))
    w = Window.partitionBy("query").orderBy("doc_id")
    first = hits.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= PAGE_SIZE) \
        .groupBy("query").agg(F.array_sort(F.collect_list("doc_id")).alias("first_ids"))
    return counts.join(first, "query").select("query", "n_hits", "first_ids")


def regexp_search(docs: DataFrame, queries: DataFrame,
                  fields: list[str] = ("p", "pro_sup_sno")) -> DataFrame:
    """Per query: number of documents containing it and the 20 smallest ids."""
    return _counted(substring_hits(docs, queries, list(fields)))


def _family(text):
    """Text with every run of digits cut to its first digit."""
    return F.regexp_replace(text, "([0-9])[0-9]+", "$1")


def pattern_search(docs: DataFrame, queries: DataFrame,
                   fields: list[str] = ("p", "pro_sup_sno")) -> DataFrame:
    """Per query: number of documents of its part family and the 20 smallest ids.

    In a query every run of digits stands for its first digit and any digits
    after it; other characters stand for themselves.  After a character that is
    no digit, a run in a value must begin with that digit, so the query is found
    as a substring once both have their runs cut to the first digit.  A query
    that begins with a digit may start inside a run: what follows it is found
    the same way, and the candidates are then tried from every digit.
    """
    values = searchable_values(docs, list(fields))
    asked = queries.select("query", _family(F.col("query")).alias("family"))
    inside = F.col("family").rlike("^[0-9]")
    asked = asked.withColumn("inside", inside).withColumn("needle", F.when(inside & (F.length("family") > 1), F.expr("substring(family, 2)"))
                                                          .otherwise(F.col("family")))
    needles = asked.select(F.col("needle").alias("query"), (F.col("family").rlike("^[0-9]$")).alias("digit")).distinct()
    plain = holding(values, needles.filter("digit"))
    cut = holding(values.withColumn("value", _family(F.col("value"))), needles.filter("not digit"))
    found = plain.unionByName(cut).withColumnRenamed("query", "needle").join(asked, "needle")
    sure = ~F.col("inside") | (F.length("family") == 1)
    starts = F.exists(F.sequence(F.lit(1), F.length("value")), lambda i: F.startswith(
        _family(F.substr(F.col("value"), i)), F.col("family")))
    tried = found.filter(~sure).join(values, ["doc_id", "field"]).filter(starts)
    return _counted(found.filter(sure).select("query", "doc_id").unionByName(tried.select("query", "doc_id")))


def boost_exact(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query, doc_id, weight)`` where the query's MD5 equals a stored key.

    One equi-join per key column; the weight multiplies 4, 3 and 2 for the
    keys that match.
    """
    q = queries.select("query", F.md5("query").alias("_h"))
    parts = []
    for col, weight in EXACT_BOOSTS:
        d = docs.select("doc_id", F.col(col).alias("_h")).filter(F.col("_h").isNotNull())
        parts.append(q.join(d, "_h").select("query", "doc_id", F.lit(weight).alias("_w")))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allp.groupBy("query", "doc_id").agg(
        F.product("_w").cast("int").alias("weight"))


def catalog_search(docs: DataFrame, queries: DataFrame,
                   fields: list[str] = OFFER_FIELDS,
                   scores: DataFrame | None = None) -> DataFrame:
    """Substring and token clauses over four fields, exact-match boosts,
    active documents only; first page per query.

    Token statistics come from all documents; a substring hit adds 1 per
    field; boosts multiply the sum.  ``scores`` are stored
    :func:`term_scores` of ``docs``, computed here when not given.
    """
    active = docs.filter(F.col("status") == 1)
    sub = substring_hits(active, queries, fields).distinct() \
        .select("query", "doc_id", F.lit(1.0).alias("score"))
    scores = term_scores(docs, fields) if scores is None else scores
    return ranked_first_page(scores, queries, fields,
                             eligible=active.select("doc_id"), extra=sub,
                             boosts=boost_exact(active, queries))


def catalog_hits(docs: DataFrame, queries: DataFrame, fields: list[str] = OFFER_FIELDS,
                 scores: DataFrame | None = None,
                 keep: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """Every hit of :func:`catalog_search` with its score, not only the first
    page: ``(query, doc_id, score, total_hits)``.  If ``queries`` have a column
    ``last``, hits far beyond that rank are left out.

    Queries with the same common terms share those terms' hits, which are
    scored and counted once; each query takes only as many as it can show.
    ``keep`` may store what is read several times.
    """
    if "last" not in queries.columns:
        queries = queries.withColumn("last", F.lit(2 ** 62))
    active = docs.filter(F.col("status") == 1)
    scores = term_scores(docs, fields) if scores is None else scores
    sub = substring_hits(active, queries, fields).distinct().select("query", "doc_id", F.lit(1.0).alias("score"))
    exact, sets, of_set = _candidates_and_sets(scores, queries, fields, active.select("doc_id"), sub,
                                               boost_exact(active, queries), COMMON_TERM_DOCS)
    exact, sets, of_set = keep(exact, "search_candidates"), keep(sets, "search_sets"), keep(of_set, "search_set_scores")
    # Candidates that hold a common term are among the documents of the set.
    own = exact.groupBy("query").agg(F.sum(F.when(F.col("common"), 0).otherwise(1)).alias("n"))
    shared = sets.join(of_set.groupBy("set_key").agg(F.count("*").alias("n")), "set_key").select("query", "n")
    totals = own.unionByName(shared).groupBy("query").agg(F.sum("n").alias("total_hits"))

    # Candidates never rank lower than in their set, so a set's first ``last`` suffice.
    asked = sets.join(queries.select("query", "last"), "query")
    depth = asked.groupBy("set_key").agg(F.lit(1).alias("low"), F.max("last").alias("high"))
    begun = of_set.withColumn("beginning", F.substring("doc_id", 1, ID_BEGINNING))
    top = begun.join(_reached(begun, depth, "set_key"), ["set_key", "score", "beginning"])
    fill = asked.join(top, "set_key").filter("above < last").select("query", "doc_id", "score") \
        .join(exact, ["query", "doc_id"], "left_anti")
    return exact.select("query", "doc_id", F.round("score", 6).alias("score")).unionByName(fill).join(totals, "query")


def _reached(hits: DataFrame, wanted: DataFrame, of: str) -> DataFrame:
    """Groups of hits with the same score and ``beginning`` of the document id
    that reach into the ranks ``low`` to ``high`` wanted of each ``of``, with the
    number of hits ``above`` them.  No task sorts all hits of one ranking."""
    counts = hits.groupBy(of, "score", "beginning").agg(F.count("*").alias("n"))
    of_score = counts.groupBy(of, "score").agg(F.sum("n").alias("n_score"))
    before = Window.partitionBy(of).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    of_score = of_score.withColumn("above", F.coalesce(F.sum("n_score").over(before), F.lit(0))) \
        .join(wanted, of).filter("above < high and above + n_score >= low")
    earlier = Window.partitionBy(of, "score").orderBy("beginning").rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(of_score, [of, "score"]) \
        .withColumn("above", F.col("above") + F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .filter("above < high and above + n >= low").select(of, "score", "beginning", "above")


def result_pages(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """The wanted part of each query's ranking, at any depth.

    ``hits`` come from :func:`catalog_hits`.  ``requests`` has ``request_id``,
    ``query`` and the ranks ``first`` to ``last``.  Hits rank by score, then by
    document id.  Only hits in groups that a request reaches are ranked.
    """
    hits = hits.withColumn("beginning", F.substring("doc_id", 1, ID_BEGINNING))
    wanted = requests.groupBy("query").agg(F.min("first").alias("low"), F.max("last").alias("high"))
    near = Window.partitionBy("query", "score", "beginning").orderBy("doc_id")
    ranked = hits.join(_reached(hits, wanted, "query"), ["query", "score", "beginning"]) \
        .withColumn("rank", F.col("above") + F.row_number().over(near))
    return requests.join(ranked, "query").filter("rank between first and last") \
        .select("request_id", "rank", "doc_id", "score", "total_hits")
