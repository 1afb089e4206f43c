"""Crawl jobs over stored pages ``(page_id, url, html)``.

Every job reads the whole ``pages`` table, runs one selector profile per
layout through the Arrow-batched extractor and cleans the raw strings with
native column expressions.  A page on which a layout finds no record gives
one row with status 1, so coverage of every layout is visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partline.functions.text import lenient_decimal, lenient_integer, squash_text, strip_label
from partline.operators import extract, sites
from partline.operators.offers import PARAMETRIC_COLUMNS, parametric_csv_lines
from partline.session import fresh_dir
from partline.sources.sinks import materialize, write_lines
from partline.sources.tables import read_table

# Attempts after which an unfinished URL is given up.
MAX_ATTEMPTS = 3


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pages")


def _run(pages: DataFrame, profile) -> DataFrame:
    return extract.extract_records(pages, profile)


def extract_records(spark: SparkSession, root: str) -> DataFrame:
    """Navigation links of every page as records (text and target)."""
    return _run(_pages(spark, root), sites.NAV_LINKS)


def extract_aggregator_rows(spark: SparkSession, root: str) -> DataFrame:
    """Aggregator result rows: part, maker, description, stock and quantity/price lists."""
    r = sites.offer_columns(_run(_pages(spark, root), sites.AGGREGATOR))
    return r.select("page_id", "url", "record", "status", "part", "maker",
                    squash_text("description").alias("description"), "stock",
                    sites.numbers(F.col("qty")).alias("qty"),
                    sites.numbers(F.col("price"), "decimal").alias("price"))


def extract_quote_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quote table rows read by cell position."""
    r = sites.offer_columns(_run(_pages(spark, root), sites.QUOTE))
    return r.select("page_id", "url", "record", "status", "part", "maker", "stock",
                    lenient_integer("moq").alias("moq"),
                    lenient_integer("step").alias("step"),
                    lenient_decimal("price_rmb").alias("price_rmb"),
                    squash_text("supplier").alias("supplier"))


def _ladder(df: DataFrame, steps: str, *prices: str) -> list:
    return [sites.step_bounds(F.col(steps)).alias(steps)] + \
        [sites.numbers(F.col(p), "decimal").alias(p) for p in prices]


def extract_dual_currency_rows(spark: SparkSession, root: str) -> DataFrame:
    """Supplier-grouped offers with Hong Kong and RMB prices, three layouts in one pass."""
    r = sites.offer_columns(extract.extract_layouts(_pages(spark, root), sites.DUAL_CURRENCY))
    return r.select("page_id", "url", "layout", "record", "status",
                    sites.clean_text("supplier").alias("supplier"), "part", "maker", "stock",
                    *_ladder(r, "steps", "price_hk", "price_rmb"))


def extract_own_and_overseas(spark: SparkSession, root: str) -> DataFrame:
    """A distributor's own-stock rows and its visible overseas supplier blocks."""
    layouts = {"own": sites.OWN_STOCK, "overseas": sites.OVERSEAS}
    r = sites.offer_columns(extract.extract_layouts(_pages(spark, root), layouts))
    return r.select("page_id", "url", F.col("layout").alias("source"), "record", "status",
                    "supplier", "part", "maker", "stock", *_ladder(r, "steps", "prices"))


def extract_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows with category, package, item code, stock, reel size, sales and ladder."""
    r = sites.offer_columns(_run(_pages(spark, root), sites.LISTING))
    return r.select("page_id", "url", "record", "status", "part", strip_label(F.col("maker")).alias("maker"),
                    sites.clean_text("category").alias("category"),
                    sites.clean_text("package").alias("package"),
                    strip_label(squash_text("item_code")).alias("item_code"), "stock",
                    lenient_integer("reel").alias("reel"),
                    lenient_integer("sales").alias("sales"),
                    *_ladder(r, "steps", "prices"))


def extract_detail_page(spark: SparkSession, root: str) -> DataFrame:
    """One offer per product detail page: part, maker, package, RoHS, availability, price breaks."""
    r = _run(_pages(spark, root), sites.DETAIL)
    part = squash_text(F.try_element_at("title", F.lit(2)))
    return r.select(
        "page_id", "url",
        F.when(part.isNull() | (part == ""), F.lit(1)).otherwise(F.lit(0)).alias("status"),
        part.alias("part"),
        sites.clean_text(F.try_element_at("title", F.lit(3))).alias("maker"),
        sites.clean_text(F.try_element_at("labels", F.lit(1))).alias("package"),
        sites.clean_text(F.try_element_at("labels", F.lit(2))).alias("rohs"),
        sites.numbers(F.slice(F.coalesce("availability", F.array().cast("array<string>")),
                              1, 8)).alias("availability"),
        sites.step_bounds(F.col("break_qty")).alias("steps"),
        sites.numbers(F.col("break_price"), "decimal").alias("prices"))


def extract_parametrics(spark: SparkSession, root: str) -> DataFrame:
    """Parametric table of a passive part: seven values."""
    r = _run(_pages(spark, root), sites.PARAMETRIC)
    names = list(sites.PARAMETRIC.fields)
    cols = [squash_text(n).alias(n) for n in names]
    missing = F.col("part").isNull() | (squash_text("part") == "")
    return r.select("page_id", "url",
                    F.when(missing, F.lit(1)).otherwise(F.lit(0)).alias("status"),
                    *cols)


def parametric_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Part data of the stored parametric pages, written as a headerless CSV
    file of seven columns: one line for every page."""
    pages = read_table(spark, root, "shop_pages").where("layout = 'parametric' and html is not null")
    cells = _run(pages, sites.PART_TABLE_ROWS)
    parts = cells.groupBy("page_id").agg(*[F.max(F.when(F.col("record") == i, squash_text("value"))).alias(c)
                                           for i, c in enumerate(PARAMETRIC_COLUMNS)])
    lines = materialize(spark, parametric_csv_lines(parts), "parametric_lines")
    write_lines(lines, fresh_dir(spark, "parametric_csv"), ["page_id"])
    return lines


def extract_part_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Part numbers (and makers) of two listing layouts, header rows skipped."""
    r = extract.extract_layouts(_pages(spark, root), sites.PART_NUMBERS)
    return r.select("page_id", "url", "layout", "record", "status",
                    squash_text("part").alias("part"), sites.clean_text("maker").alias("maker"))


def extract_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sub-category links of wanted categories, made absolute."""
    r = _run(_pages(spark, root), sites.CATEGORIES).filter(F.col("status") == 0)
    number = F.substring_index(F.trim(F.col("title")), ".", 1)
    r = r.filter(number.isin(*sites.WANTED_CATEGORIES))
    return r.select("page_id", "url", number.alias("category"),
                    F.posexplode("links").alias("position", "href")) \
            .select("page_id", "category", F.col("position").cast("int"),
                    sites.absolute_url(F.col("url"), F.col("href")).alias("link"))


def page_count_column(count_text) -> tuple:
    """Total after "of" in a record-count text and its page count."""
    after = F.substring_index(F.coalesce(count_text, F.lit("")), "of", -1)
    has_of = F.instr(F.coalesce(count_text, F.lit("")), "of") > 0
    total = F.when(has_of, lenient_integer(F.regexp_replace(after, ",", ""))) \
             .otherwise(F.lit(0).cast("bigint"))
    pages = F.ceil(total / F.lit(sites.RESULTS_PER_PAGE)).cast("int")
    return total, pages


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Result count of a listing and its page count at twenty per page."""
    r = _run(_pages(spark, root), sites.RECORD_COUNT)
    total, pages = page_count_column(F.col("count_text"))
    return r.select("page_id", "url", total.alias("total"), pages.alias("pages"),
                    F.when(F.col("count_text").isNull(), 1).otherwise(0).alias("status"))


def _templates(pages: DataFrame) -> DataFrame:
    """The list item with the highest page number whose own link has the form
    of a page's address: it gives the template and the last page."""
    r = _run(pages, sites.PAGER)
    parts = r"^([^_]*_[^_]*_)[^_]*(_.*)?$"
    # What is too large for a page number, such as a phone number, is none.
    n = F.coalesce(lenient_integer("text").try_cast("int"), F.lit(0))
    found = F.when((n > 0) & F.col("href").rlike(parts), F.struct(
        n.alias("n"), "record", F.regexp_extract("href", parts, 1).alias("prefix"), F.regexp_extract("href", parts, 2).alias("suffix")))
    best = r.groupBy("page_id", "url").agg(F.max(found).alias("t"))
    return best.select(
        "page_id", "url", F.coalesce("t.n", F.lit(0)).alias("last_page"),
        F.when(F.col("t").isNotNull(), sites.absolute_url(F.col("url"), F.col("t.prefix"))).alias("prefix"),
        "t.suffix", F.when(F.col("t").isNull(), 1).otherwise(0).alias("status"))


def pager_templates(spark: SparkSession, root: str) -> DataFrame:
    """URL template (prefix, suffix) and last page number from a listing's pager."""
    return _templates(_pages(spark, root))


def expand_pages(spark: SparkSession, root: str) -> DataFrame:
    """One URL per listing page of every usable template."""
    t = _templates(_pages(spark, root)).filter(F.col("status") == 0)
    return t.select("page_id", F.explode(F.sequence(F.lit(1), F.col("last_page")))
                    .alias("page"), "prefix", "suffix") \
            .select("page_id", F.col("page").cast("int"),
                    F.concat("prefix", F.col("page").cast("string"),
                             F.coalesce("suffix", F.lit(""))).alias("link"))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link of every stored page as an absolute URL, in document order."""
    return extract.extract_links(_pages(spark, root))


def unseen_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct linked URLs not yet among the stored pages."""
    pages = _pages(spark, root)
    links = extract.extract_links(pages).select(F.col("link").alias("url"))
    return links.distinct().join(pages.select("url"), "url", "left_anti")


def pending_urls(spark: SparkSession, root: str) -> DataFrame:
    """Planned links without a successful fetch, split into retry and gave_up.

    A stored page with HTML is a success; one without is a failed attempt.
    """
    pages = _pages(spark, root)
    planned = extract.extract_links(pages).select(F.col("link").alias("url")).distinct()
    tries = pages.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("html").isNotNull() & (F.length("html") > 0)).alias("ok"))
    p = planned.join(tries, "url", "left") \
        .select("url", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
                F.coalesce("ok", F.lit(0)).alias("ok")) \
        .filter(F.col("ok") == 0)
    return p.select("url", "attempts",
                    F.when(F.col("attempts") >= MAX_ATTEMPTS, "gave_up")
                     .otherwise("retry").alias("state"))


def harvest_offers(spark: SparkSession, root: str) -> DataFrame:
    """Seeds to listings to detail pages to normalised offers.

    Seed pages link to listing pages; listing pages (found among the stored
    pages by URL) give listing rows, and their links lead to detail pages
    that give one offer each.  Every hop is an equi-join on the URL.
    """
    pages = _pages(spark, root)
    seed_links = extract.extract_links(pages).select(F.col("link").alias("url")).distinct()
    listings = pages.join(seed_links, "url", "left_semi")
    rows = sites.offer_columns(_run(listings, sites.LISTING)).filter(F.col("status") == 0)
    listed = rows.select("url", F.lit("listing").alias("kind"), "part", "maker", "stock",
                         *_ladder(rows, "steps", "prices"))
    detail_links = extract.extract_links(listings).select(F.col("link").alias("url")).distinct()
    details = _run(pages.join(detail_links, "url", "left_semi"), sites.DETAIL)
    part = squash_text(F.try_element_at("title", F.lit(2)))
    detailed = details.filter(part.isNotNull() & (part != "")).select(
        "url", F.lit("detail").alias("kind"), part.alias("part"),
        sites.clean_text(F.try_element_at("title", F.lit(3))).alias("maker"),
        lenient_integer(F.try_element_at("availability", F.lit(1))).alias("stock"),
        sites.step_bounds(F.col("break_qty")).alias("steps"),
        sites.numbers(F.col("break_price"), "decimal").alias("prices"))
    return listed.unionByName(detailed)
