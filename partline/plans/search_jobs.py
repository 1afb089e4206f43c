"""Search jobs: analyse the house documents and answer every logged search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.functions.text import trim_unicode
from partline.operators import catalog, search
from partline.plans.catalog_jobs import BUILD_TIME, _catalog_inputs, _published
from partline.sources.sinks import materialize
from partline.sources.tables import read_table


def _house(spark: SparkSession, root: str) -> DataFrame:
    """The house documents, written once: every search branch reads them."""
    offers, makers, skus, products = _catalog_inputs(spark, root)
    docs = catalog.house_catalog(offers, makers, skus, products, BUILD_TIME)
    return materialize(spark, docs, "house_docs")


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return search.query_table(read_table(spark, root, "search_log"))


def analyze_offer_text(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the four searchable fields of every house document."""
    return search.analyze_fields(_house(spark, root))


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    """Term frequencies and field lengths of the searchable house fields,
    published as ``postings`` for later batches of queries."""
    return _published(spark, search.build_postings(_house(spark, root)), "postings")


def match_search(spark: SparkSession, root: str) -> DataFrame:
    """First page of ranked token matches on the part number for every logged search."""
    docs = _house(spark, root)
    scores = materialize(spark, search.term_scores(docs, ["p"]), "term_scores_p")
    return search.match_search(docs, _queries(spark, root), scores=scores)


def regexp_search(spark: SparkSession, root: str) -> DataFrame:
    """Logged searches found as substrings of house part numbers: hit counts and first ids."""
    return search.regexp_search(_house(spark, root), _queries(spark, root))


def pattern_search(spark: SparkSession, root: str) -> DataFrame:
    """Part families of the requested keywords in house part numbers: hit counts and first ids."""
    asked = read_table(spark, root, "search_requests").select(F.col("keyword").alias("keywords"))
    return search.pattern_search(_house(spark, root), search.query_table(asked))


def boost_exact(spark: SparkSession, root: str) -> DataFrame:
    """Logged searches equal to a document's part number, supplier part number or maker by hash."""
    return search.boost_exact(_house(spark, root), _queries(spark, root))


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Full product search for every logged query: first page over four fields with boosts."""
    docs = _house(spark, root)
    scores = materialize(spark, search.term_scores(docs, search.OFFER_FIELDS), "term_scores")
    return search.catalog_search(docs, _queries(spark, root), scores=scores)


def search_request_pages(spark: SparkSession, root: str) -> DataFrame:
    """The result page that every search request asks for, with the number of
    all hits.  Page 1 and 20 hits a page stand in for what is missing or below 1."""
    size = F.when(F.col("per_page") >= 1, F.col("per_page")).otherwise(search.PAGE_SIZE)
    page = F.when(F.col("page") >= 1, F.col("page")).otherwise(1)
    # Ranks past any table's end are cut there, so that they stay whole numbers.
    end = F.least(page.cast("decimal(38,0)") * size, F.lit(2 ** 62).cast("decimal(38,0)")).cast("bigint")
    requests = read_table(spark, root, "search_requests").select(
        "request_id", trim_unicode("keyword").alias("query"), (end - size + 1).alias("first"), end.alias("last"))
    requests = requests.filter("query <> ''")
    docs = _house(spark, root)
    scores = materialize(spark, search.term_scores(docs, search.OFFER_FIELDS), "term_scores")
    queries = materialize(spark, requests.groupBy("query").agg(F.max("last").alias("last")), "search_queries")
    hits = search.catalog_hits(docs, queries, scores=scores, keep=lambda rows, name: materialize(spark, rows, name))
    hits = materialize(spark, hits, "search_hits")
    return search.result_pages(hits, requests)
