"""Content of the CSV exports, the monitoring union and the retry list."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from partline.plans import extract_jobs, offer_jobs


def number(value) -> Decimal:
    return Decimal(value or 0)


def test_offer_csv_holds_every_offer(spark, small_root):
    rows = offer_jobs.write_offer_csv(spark, small_root).collect()
    assert len(rows[0]) == 61
    # Part, maker, sale price, stock, first step, first price and page address.
    got = Counter((r[0], r[2] or "", number(r[3]), number(r[4]), number(r[18]), number(r[28]), r[51]) for r in rows)
    want = Counter()
    for o in offer_jobs.normalize_scraped_offers(spark, small_root).collect():
        step, price = (o.steps or [0])[0], (o.prices or [0])[0]
        want[o.part, o.maker or "", number(price), number(o.stock), number(step), number(price), o.url] += 1
    assert got == want


def test_passive_csv_holds_every_offer(spark, small_root):
    rows = offer_jobs.write_passive_csv(spark, small_root).collect()
    assert len(rows[0]) == 10
    got = Counter((r[1], r[5] or "", number(r[6]), number(r[9])) for r in rows)
    assert got == Counter((o.part, o.maker or "", number((o.prices or [0])[0]), number(o.stock))
                          for o in offer_jobs.normalize_scraped_offers(spark, small_root).collect())


def test_pending_urls(spark, tmp_path):
    site = "http://shop.example.com"
    links = "".join(f'<a href="/{name}">x</a>' for name in ("new", "failed", "given-up", "done"))
    stored = [(1, f"{site}/", links), (2, f"{site}/failed", None), (3, f"{site}/done", None), (4, f"{site}/done", "<p>x</p>")]
    stored += [(5 + i, f"{site}/given-up", "") for i in range(3)]
    spark.createDataFrame(stored, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {(r.url.removeprefix(site), r.attempts, r.state) for r in extract_jobs.pending_urls(spark, str(tmp_path)).collect()}
    assert got == {("/new", 0, "retry"), ("/failed", 1, "retry"), ("/given-up", 3, "gave_up")}
