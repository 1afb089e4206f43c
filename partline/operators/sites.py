"""Selector profiles of the distributor and aggregator pages the crawl
reads, and the native clean-up of what they return.

Each profile names the record rows of one page layout and the cells to
read inside them.  :func:`partline.operators.extract.extract_records` runs a
profile over the stored pages in Arrow batches; everything after that
(squashing white space, lenient numbers, ladder steps, currency lists) is
plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partline.functions.text import (lenient_decimal, lenient_integer,
                                     squash_text, strip_label, tier_lower_bound,
                                     trim_unicode)
from partline.operators.extract import Field, Profile

# Links in the navigation list of a page: one record per list item.
NAV_LINKS = Profile("nav_links", "nav li", {
    "text": Field("a"), "href": Field("a", attr="href")})

# Aggregator result table: one row per distributor offer, quantity breaks in
# the left spans of the price cell and prices in the right ones.
AGGREGATOR = Profile("aggregator", "tr", {
    "part": Field("td.td-part-number"),
    "maker": Field("td.td-distributor-name"),
    "description": Field("td.td-description"),
    "stock": Field("td.td-stock"),
    "qty": Field("td.td-price span.list-left", many=True),
    "price": Field("td.td-price span.list-right", many=True)})

# Quote table with positional cells: part 0, maker 1, stock 3, minimum order
# 4, step 5, RMB price 6, supplier 11.
QUOTE = Profile("quote", "tr[ng-repeat]", {
    "part": Field("td", index=0), "maker": Field("td", index=1),
    "stock": Field("td", index=3), "moq": Field("td", index=4),
    "step": Field("td", index=5), "price_rmb": Field("td", index=6),
    "supplier": Field("td", index=11)})

# Three layouts of supplier-grouped offers with Hong Kong and RMB prices.  The
# second shows one price for each step, which stands for both.
DUAL_CURRENCY = {
    "tabbed": Profile("tabbed", "tr[data-tabname]", {
        "supplier": Field("", attr="data-tabname"),
        "part": Field("td.w140.break-word"), "maker": Field("td.w120.break-word"),
        "stock": Field("td.speStock p"),
        "steps": Field("td.w75:eq(0) p", many=True),
        "price_hk": Field("td.w75:eq(1) p", many=True),
        "price_rmb": Field("td.w75:eq(2) p", many=True)}),
    "ordered": Profile("ordered", ".supplier > .result > table > tbody > tr", {
        "supplier": Field("^.supplier", attr="id"),
        "part": Field("td:eq(0) span p a"), "maker": Field("td", index=1),
        "stock": Field("td", index=2),
        "steps": Field("td.price li span:eq(0)", many=True),
        "price_hk": Field("td.price li span:eq(1)", many=True),
        "price_rmb": Field("td.price li span:eq(1)", many=True)}),
    "sectioned": Profile("sectioned", ".searchbox > section > section.cont > ul", {
        "supplier": Field("li", index=0),
        "part": Field("li:eq(1) > a.fc_li"), "maker": Field("li", index=2),
        "stock": Field("li:eq(4) p"),
        "steps": Field("li.w250.morePrice .link p:eq(0)", many=True),
        "price_rmb": Field("li.w250.morePrice .link p:eq(1)", many=True),
        "price_hk": Field("li.w250.morePrice .link p:eq(2)", many=True)}),
}

# A stock row holds four top-aligned cells: picture, description, ladder (one
# header row) and stock.  The cells are tables themselves.
_ABOUT = "td[valign=top]:eq(1) > table > tbody"
_STEPS = "td[valign=top]:eq(2) table > tbody > tr:gt(0)"
_STOCK = "td[valign=top]:eq(3) > table > tbody"
_STOCK_ROW = {
    "part": Field(f"{_ABOUT} > tr:eq(1) > td:eq(0)"),
    "maker": Field(f"{_ABOUT} > tr:eq(0) > td:eq(1)"),
    "stock": Field(f"{_STOCK} > tr:eq(2)"),
    "steps": Field(f"{_STEPS} > td:eq(0) > span > span", many=True),
    "prices": Field(f"{_STEPS} > td:eq(1) span:is(.STYLE10,.trigger)", many=True)}

# A distributor's own stock table and its overseas supplier blocks; hidden
# overseas blocks and the header of the others are skipped.
OWN_STOCK = Profile("own", "#self_product_list_div table#productTab tbody.product_tbody_cls tr:eq(1)", _STOCK_ROW)
OVERSEAS = Profile("overseas", ".haiwaidg .haiwaidg_txt > table > tbody:gt(0)", {
    "supplier": Field("^.haiwaidg", attr="id"),
    "part": Field("td.xs_left", index=0),
    "maker": Field("td.xs_left:eq(1) font"),
    "stock": Field("td.xs:eq(0) li"),
    "steps": Field("td.xs:eq(1) .shoujiaqj .shoujiaqj_left", many=True),
    "prices": Field("td.xs:eq(1) .shoujiaqj .shoujiaqj_right:eq(0)", many=True)}, skip_hidden=True)

# Listing rows: the same stock row with category, package, item code, reel size
# and recent sales.
LISTING = Profile("listing", "tbody.product_tbody_cls tr:eq(1)", _STOCK_ROW | {
    "category": Field(f"{_ABOUT} > tr:eq(0) > td:eq(0) a"),
    "package": Field(f"{_ABOUT} > tr:eq(3) > td:eq(0) span"),
    "item_code": Field(f"{_ABOUT} > tr:eq(3) > td:eq(1) p"),
    "reel": Field(f"{_STOCK} > tr:eq(0)"), "sales": Field(f"{_STOCK} > tr:eq(1)")})

# Product detail page: a heading block whose second and third lines are part
# and maker, package and RoHS labels, eight availability values (stock first)
# and the price breaks.
DETAIL = Profile("detail", ":root", {
    "title": Field("h1.productinfo .tierstoincludeindescription", split_br=True),
    "labels": Field("ul.productinfoiconfields span.labeltext", many=True),
    "availability": Field("ul.stockAvailabilityChart .value", many=True),
    "break_qty": Field("ul.pricebreaks li .label", many=True),
    "break_price": Field("ul.pricebreaks li .value span#pricesplitprice", many=True)})

# Parametric table of a passive part: seven rows, value in the second cell.
PARAMETRIC = Profile("parametric", ":root", {
    name: Field(f"tbody > tr:nth-child({i + 1}) > td", index=1)
    for i, name in enumerate(["part", "maker", "resistance", "tolerance",
                              "size", "temperature", "power"])})

# Every row of the framed part table, by its second cell.
PART_TABLE_ROWS = Profile("part_table_rows", ".red_bord tr", {"value": Field("td", index=1)})

# Part-number listings of two layouts; the first two rows are headers.
PART_NUMBERS = {
    "table": Profile("table", "table .SearchResultsTable tr", {
        "part": Field("td:eq(3) a"), "maker": Field("td:eq(4) a")},
        skip_rows=2),
    "cards": Profile("cards", "table.serp-cards-table tbody.serp-part-card", {
        "part": Field("span.part-card-mpn"), "maker": Field("td", index=4)},
        skip_rows=2),
}

# Category blocks: title "NN.name" and the sub-category links below it.
CATEGORIES = Profile("categories", ".CatalogList_amon_div", {
    "title": Field(".CatalogList_amon_div_title a"),
    "links": Field(".CatalogList_amon_div_nr ul li a", attr="href", many=True)})
# Category numbers the crawl wants.
WANTED_CATEGORIES = ("15", "16", "17", "18", "19", "20", "21", "22", "27")

# Result count text such as "1 - 20 of 1,234".
RECORD_COUNT = Profile("record_count", ":root", {
    "count_text": Field("span#ucProductList_lblrecordcount")})

# List items, among them those of a pager: text and link target of each.
PAGER = Profile("pager", "ul > li", {"text": Field(), "href": Field("a", attr="href")})

RESULTS_PER_PAGE = 20


def clean_text(c) -> Column:
    """Trimmed text with runs of white space collapsed."""
    return F.regexp_replace(trim_unicode(c), r"(?U)\s+", " ")


def numbers(c, kind: str = "int") -> Column:
    """Lenient numbers of every element of a string list."""
    fn = lenient_integer if kind == "int" else lenient_decimal
    return F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda x: fn(x))


def offer_columns(df: DataFrame) -> DataFrame:
    """Common clean-up: squashed part number, trimmed maker, lenient stock."""
    out = df
    if "part" in df.columns:
        out = out.withColumn("part", squash_text("part"))
    if "maker" in df.columns:
        out = out.withColumn("maker", clean_text("maker"))
    if "stock" in df.columns:
        out = out.withColumn("stock", lenient_integer(strip_label(F.col("stock"))))
    return out


def step_bounds(c) -> Column:
    """Lower bounds of every quantity step of a list."""
    return F.transform(F.coalesce(c, F.array().cast("array<string>")),
                       lambda x: tier_lower_bound(x))


# Steps up (``../``) that a relative link may hold.
MOST_STEPS_UP = 8


def absolute_url(base: Column, href: Column) -> Column:
    """``href`` made absolute against the page URL ``base``.

    Absolute links stay; ``//host/x`` takes the page's scheme; ``/x`` takes
    its scheme and host; other relative links resolve against the page's
    folder.  Fragments are removed.
    """
    h = trim_unicode(href)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"^([^?#]*/)", 1)
    out = (F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), h)
            .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
            .when(h.startswith("/"), F.concat(origin, h))
            .when(h.startswith("?"), F.concat(F.regexp_extract(base, r"^([^?#]*)", 1), h))
            .otherwise(F.concat(folder, F.regexp_replace(h, r"^(\./)+", ""))))
    # Each pass resolves one step up; steps beyond the host's root are dropped.
    for _ in range(MOST_STEPS_UP):
        out = F.regexp_replace(out, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(?:/[^/?#]+)*?)(?:/(?!\.\./)[^/?#]+)?/\.\./", "$1/")
    return F.regexp_replace(out, r"#.*$", "")
