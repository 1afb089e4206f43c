"""Extraction over stored pages, on small pages written for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from partline.operators import extract, sites
from partline.plans import extract_jobs

# Made-up pages for the test; markup is deliberately untidy.
LINK_PAGE = """<html><head><script>var s = '<a href="/in-script">x</a>';</script>
<style>a[href="/in-style"] {}</style></head><body>
<!-- <a href="/in-comment">no</a> -->
<A HREF="/abs">one</A>
<a href='rel/two?x=1&amp;y=2#frag'>two</a>
<a href=../up>three</a>
<a href="  #top ">skip</a><a href="JavaScript:void(0)">skip</a><a href="mailto:a@b">skip</a>
<a name="no-href">skip</a><a href="">skip</a>
<div><p><a href="//cdn.example.org/x">four</a></div>
<a href="https://other.example.com/Page/">five</a>
</body></html>"""

AGGREGATOR_PAGE = """<table>
<tr><th>head</th></tr>
<tr><td class="td-part-number"> LM 358
N </td><td class="td-distributor-name"> TI </td>
<td class="td-description">Dual  op amp</td><td class="td-stock">In stock: 1,200</td>
<td class="td-price"><span class="list-left">1</span><span class="list-right">$0.50</span>
<span class="list-left">100</span><span class="list-right">$0.25</span></td></tr>
</table>"""

PAGER_PAGE = """<ul><li><a href="/c_5_1_0_x_0.html">1</a></li><li><a href="/c_5_2_0_x_0.html">2</a></li>
<li><a href="/c_5_7_0_x_0.html">7</a></li><li><a href="/c_5_2_0_x_0.html">next</a></li></ul>
<span id="ucProductList_lblrecordcount">1 - 20 of 1,234</span>"""


def pages(spark, *rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_links_in_document_order(spark):
    df = pages(spark, (1, "http://shop.example.com/a/b/page.html?q=1", LINK_PAGE),
               (2, "http://shop.example.com/", None))
    got = [(r.page_id, r.position, r.link)
           for r in extract.extract_links(df).orderBy("page_id", "position").collect()]
    assert got == [
        (1, 0, "http://shop.example.com/abs"),
        (1, 1, "http://shop.example.com/a/b/rel/two?x=1&y=2"),
        (1, 2, "http://shop.example.com/a/up"),
        (1, 3, "http://cdn.example.org/x"),
        (1, 4, "https://other.example.com/Page/"),
    ]


def test_aggregator_row_is_cleaned(spark):
    df = pages(spark, (7, "http://agg.example.com/s?k=lm358", AGGREGATOR_PAGE))
    rows = extract.extract_records(df, sites.AGGREGATOR).collect()
    assert [r.status for r in rows] == [0, 0]
    spark_rows = sites.offer_columns(extract.extract_records(df, sites.AGGREGATOR)) \
        .filter(F.col("part") != "").collect()
    assert len(spark_rows) == 1
    r = spark_rows[0]
    assert (r.part, r.maker, r.stock) == ("LM358N", "TI", 1200)
    assert r.qty == ["1", "100"] and r.price == ["$0.50", "$0.25"]


def test_page_without_records_reports_status_one(spark):
    df = pages(spark, (3, "http://x.example.com/", "<p>nothing</p>"))
    r = extract.extract_records(df, sites.QUOTE).collect()
    assert [(x.page_id, x.status, x.part) for x in r] == [(3, 1, None)]


def test_pager_template_and_page_count(spark, tmp_path):
    df = pages(spark, (9, "http://www.example.com/search/list.html", PAGER_PAGE))
    df.write.parquet(str(tmp_path / "pages.parquet"))
    t = extract_jobs.pager_templates(spark, str(tmp_path)).collect()[0]
    assert (t.last_page, t.prefix, t.suffix, t.status) == (
        7, "http://www.example.com/c_5_", "_0_x_0.html", 0)
    urls = [r.link for r in extract_jobs.expand_pages(spark, str(tmp_path))
            .orderBy("page").collect()]
    assert urls[0] == "http://www.example.com/c_5_1_0_x_0.html"
    assert len(urls) == 7
    c = extract_jobs.page_counts(spark, str(tmp_path)).collect()[0]
    assert (c.total, c.pages) == (1234, 62)


def test_pager_number_and_link_come_from_one_item(spark, tmp_path):
    items = ["<li>0000 555 0100</li>", '<li><a href="a_1_2_x.html">2</a></li>', '<li><a href="a_1_9_x.html">9</a></li>',
             "<li>Next</li>", '<li><a href="help_me_now.html">Help</a></li>', "<li>12</li>"]
    pages(spark, (1, "http://www.example.com/", f"<ul>{''.join(items)}</ul>")).write.parquet(str(tmp_path / "pages.parquet"))
    [t] = extract_jobs.pager_templates(spark, str(tmp_path)).collect()
    assert (t.last_page, t.prefix, t.suffix) == (9, "http://www.example.com/a_1_", "_x.html")


def test_unseen_urls_against_brute_force(spark, small_root):
    got = {r.url for r in extract_jobs.unseen_urls(spark, small_root).collect()}
    rows = spark.read.parquet(f"{small_root}/pages.parquet").collect()
    visited = {r.url for r in rows}
    links = {r.link for r in extract_jobs.extract_links(spark, small_root).collect()}
    assert got == links - visited


def test_lenient_ladder_numbers(spark):
    df = spark.createDataFrame([(["10~99", "100-999", "1,000+", None],
                                 ["¥1.5", "$0.25", "call", None])],
                               "steps array<string>, prices array<string>")
    r = df.select(sites.step_bounds(F.col("steps")).alias("s"),
                  sites.numbers(F.col("prices"), "decimal").alias("p")).collect()[0]
    assert r.s == [10, 100, 1000, 0]
    assert r.p == [Decimal("1.5"), Decimal("0.25"), Decimal("0"), Decimal("0")]


# Made-up stock row for the tests: picture, description, ladder and stock cells.
STOCK_ROW = """<tbody class="product_tbody_cls"><tr><td>head</td></tr><tr><td valign="top">picture</td>
<td valign="top"><table><tbody><tr><td><a>MOSFET</a><a>more</a></td><td>Brand：AOS</td></tr><tr><td> AO 3400 </td></tr>
<tr><td>N channel</td></tr><tr><td>Package <span>SOT-23</span></td><td><p>Code：C20917</p></td></tr></tbody></table></td>
<td valign="top"><table><tbody><tr><td>Quantity</td><td>Price</td></tr>
<tr><td><span><span>1~9</span></span></td><td><span class="STYLE10">¥0.12</span></td></tr>
<tr><td><span><span>10+</span></span></td><td><span class="trigger">¥0.10</span></td></tr></tbody></table></td>
<td valign="top"><table><tbody><tr><td>Reel 3000</td></tr><tr><td>1,234 sold</td></tr><tr><td>12,000</td></tr></tbody></table></td>
</tr></tbody>"""

OVERSEAS_ROWS = """<div class="haiwaidg_txt"><table><tbody><tr><td>head</td></tr></tbody><tbody><tr>
<td class="xs_left">TL431A</td><td class="xs_left">Maker <font>ON</font></td><td class="xs"><ul><li>500</li><li>1</li></ul></td>
<td class="xs"><div class="shoujiaqj"><span class="shoujiaqj_left">1+</span><span class="shoujiaqj_right">$0.05</span></div></td>
</tr></tbody></table></div>"""

OWN_AND_OVERSEAS_PAGE = f"""<div id="self_product_list_div"><table id="productTab">{STOCK_ROW}</table></div>
<div class="haiwaidg" id="supA">{OVERSEAS_ROWS}</div><div class="haiwaidg" id="supB" style="display: none">{OVERSEAS_ROWS}</div>"""


def test_layouts_in_one_pass_skip_hidden_blocks(spark):
    # Made-up distributor page for the test.
    df = pages(spark, (11, "http://dist.example.com/s?k=tl431", OWN_AND_OVERSEAS_PAGE))
    layouts = {"own": sites.OWN_STOCK, "overseas": sites.OVERSEAS}
    got = sites.offer_columns(extract.extract_layouts(df, layouts)).collect()
    rows = {(r.layout, r.part): r for r in got}
    assert set(rows) == {("own", "AO3400"), ("overseas", "TL431A")} and len(got) == 2
    own, far = rows[("own", "AO3400")], rows[("overseas", "TL431A")]
    assert (own.stock, own.steps, own.prices) == (12000, ["1~9", "10+"], ["¥0.12", "¥0.10"])
    assert (far.supplier, far.maker, far.stock, far.steps, far.prices) == ("supA", "ON", 500, ["1+"], ["$0.05"])


# Made-up distributor pages for the tests below, one per layout.
LISTING_PAGE = f"<table>{STOCK_ROW}</table>"

DETAIL_PAGE = """<div><h1 class="productinfo">Transistor <span class="tierstoincludeindescription"><br>BC547B<br>Fairchild</span></h1>
<ul class="productinfoiconfields"><li><span class="labeltext">TO-92</span></li>
<li><span class="labeltext">RoHS</span></li></ul>
<ul class="stockAvailabilityChart"><li><span class="value">1,000</span></li><li><span class="value">250</span></li></ul>
<ul class="pricebreaks"><li><span class="label">1+</span><span class="value"><span id="pricesplitprice">£0.10</span></span></li>
<li><span class="label">100+</span><span class="value"><span id="pricesplitprice">£0.05</span></span></li></ul></div>"""

PARAMETRIC_PAGE = """<table><tbody>
<tr><td>Part</td><td>RC0603FR-0710KL</td></tr><tr><td>Maker</td><td>Yageo</td></tr>
<tr><td>Resistance</td><td>10 kΩ</td></tr><tr><td>Tolerance</td><td>±1%</td></tr>
<tr><td>Size</td><td>0603</td></tr><tr><td>Temp</td><td>-55~155℃</td></tr>
<tr><td>Power</td><td>1/10W</td></tr></tbody></table>"""

CATEGORY_PAGE = """<div class="CatalogList_amon_div"><div class="CatalogList_amon_div_title"><a>15.Resistors</a></div>
<div class="CatalogList_amon_div_nr"><ul><li><a href="/catalog/15_1.html">Chip</a></li>
<li><a href="/catalog/15_2.html">Array</a></li></ul></div></div>
<div class="CatalogList_amon_div"><div class="CatalogList_amon_div_title"><a>31.Tools</a></div>
<div class="CatalogList_amon_div_nr"><ul><li><a href="/catalog/31_1.html">Solder</a></li></ul></div></div>"""

PART_TABLE_PAGE = """<table><tbody class="SearchResultsTable"><tr><th>h1</th></tr><tr><th>h2</th></tr>
<tr><td>x</td><td><a>img</a></td><td>y</td><td><a>LM317T</a></td><td><a>STMicro</a></td></tr></tbody></table>"""


def test_listing_detail_parametric_categories_and_part_numbers(spark, tmp_path):
    from partline.plans import extract_jobs
    rows = [(21, "http://list.example.com/c/1", LISTING_PAGE),
            (22, "http://detail.example.com/p/bc547b", DETAIL_PAGE),
            (23, "http://param.example.com/r/1", PARAMETRIC_PAGE),
            (24, "http://www.example.com/catalog.html", CATEGORY_PAGE),
            (25, "http://parts.example.com/s", PART_TABLE_PAGE)]
    pages(spark, *rows).write.parquet(str(tmp_path / "pages.parquet"))
    root = str(tmp_path)
    listing = [r for r in extract_jobs.extract_listing_rows(spark, root).collect() if r.status == 0]
    assert [(r.part, r.maker, r.category, r.package, r.item_code, r.stock, r.reel, r.sales,
             r.steps, [float(p) for p in r.prices]) for r in listing] == [
        ("AO3400", "AOS", "MOSFET", "SOT-23", "C20917", 12000, 3000, 1234, [1, 10], [0.12, 0.1])]
    detail = {r.page_id: r for r in extract_jobs.extract_detail_page(spark, root).collect()}[22]
    assert (detail.part, detail.maker, detail.package, detail.rohs, detail.availability,
            detail.steps) == ("BC547B", "Fairchild", "TO-92", "RoHS", [1000, 250], [1, 100])
    param = {r.page_id: r for r in extract_jobs.extract_parametrics(spark, root).collect()}[23]
    assert (param.status, param.part, param.maker, param.resistance, param.power) == (
        0, "RC0603FR-0710KL", "Yageo", "10kΩ", "1/10W")
    cats = sorted((r.category, r.link) for r in extract_jobs.extract_categories(spark, root).collect())
    assert cats == [("15", "http://www.example.com/catalog/15_1.html"),
                    ("15", "http://www.example.com/catalog/15_2.html")]
    parts = [(r.layout, r.part, r.maker) for r in extract_jobs.extract_part_numbers(spark, root).collect()
             if r.status == 0]
    assert parts == [("table", "LM317T", "STMicro")]


# Made-up pages for the test, one per layout of offers in two currencies.
TABBED_PAGE = """<table><tr data-tabname="supT"><td class="w140 break-word">NE 555</td><td class="w120 break-word">TI</td>
<td class="speStock"><p>1,500</p><p>10</p></td><td class="w75"><p>1+</p><p>100+</p></td>
<td class="w75"><p>HK$2.0</p><p>HK$1.5</p></td><td class="w75"><p>¥1.8</p><p>¥1.2</p></td></tr></table>"""
ORDERED_PAGE = """<div class="supplier" id="supO"><div class="result"><table><tbody><tr><td><span><p><a>NE555</a></p></span></td>
<td>ST</td><td>70</td><td class="price"><ul><li><span>1</span><span>2.5</span></li><li><span>50</span><span>2.25</span></li></ul></td>
</tr></tbody></table></div></div>"""
SECTIONED_PAGE = """<div class="searchbox"><section><section class="cont"><ul><li>supS</li><li><a class="fc_li">NE555P</a></li>
<li>TI</li><li>x</li><li><p>42</p></li><li class="w250 morePrice"><div class="link"><p>10+</p><p>¥3</p><p>$0.5</p></div></li>
</ul></section></section></div>"""


def test_offers_in_two_currencies(spark, tmp_path):
    pages(spark, (1, "http://a.example.com/", TABBED_PAGE), (2, "http://b.example.com/", ORDERED_PAGE),
          (3, "http://c.example.com/", SECTIONED_PAGE)).write.parquet(str(tmp_path / "pages.parquet"))
    rows = extract_jobs.extract_dual_currency_rows(spark, str(tmp_path)).where("status = 0").orderBy("page_id").collect()
    assert [(r.layout, r.supplier, r.part, r.maker, r.stock, r.steps, [float(p) for p in r.price_hk],
             [float(p) for p in r.price_rmb]) for r in rows] == [
        ("tabbed", "supT", "NE555", "TI", 1500, [1, 100], [2.0, 1.5], [1.8, 1.2]),
        ("ordered", "supO", "NE555", "ST", 70, [1, 50], [2.5, 2.25], [2.5, 2.25]),
        ("sectioned", "supS", "NE555P", "TI", 42, [10], [0.5], [3.0])]


def test_harvest_follows_links_to_listings_and_details(spark, tmp_path):
    seed = '<a href="/list">list</a>'
    listing = LISTING_PAGE + '<a href="/part">part</a>'
    pages(spark, (1, "http://a.example.com/", seed), (2, "http://a.example.com/list", listing),
          (3, "http://a.example.com/part", DETAIL_PAGE)).write.parquet(str(tmp_path / "pages.parquet"))
    rows = extract_jobs.harvest_offers(spark, str(tmp_path)).collect()
    assert {(r.kind, r.part, r.stock, tuple(r.steps)) for r in rows} == {
        ("listing", "AO3400", 12000, (1, 10)), ("detail", "BC547B", 1000, (1, 100))}
