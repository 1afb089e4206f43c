"""Tables and child documents kept current from a change log, against plain
sequential models, with restarts and changes that are read again."""

from __future__ import annotations

import json
import os

import pytest
from partline.plans import extract_jobs, publish_jobs


def parsed(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def changes_in_order(rows):
    once = {r.seq: r for r in rows}
    return [(once[s].op, parsed(once[s].before), parsed(once[s].after)) for s in sorted(once)]


def child_documents(rows) -> dict:
    """Documents left after applying note changes one by one."""
    def key(image):
        return f"{image['id']}:{image['title']}", str(image["pid"])

    def usable(image):
        return image is not None and all(image.get(c) is not None for c in ("id", "title", "pid"))

    left: dict = {}
    for op, before, after in changes_in_order(rows):
        if (op != "insert" and not usable(before)) or (op != "delete" and not usable(after)):
            continue
        if op == "delete" or (op == "update" and key(before) != key(after)):
            left.pop(key(before)[0], None)
        if op == "delete":
            continue
        values = {"es_title": after["title"], "content": after.get("content"),
                  "es_mylist": None if after.get("mylist") is None else after["mylist"].split(",")}
        if op == "insert" or key(before) != key(after):
            left[key(after)[0]] = {"parent": key(after)[1], **values}
        elif key(after)[0] in left:
            names = {"title": "es_title", "content": "content", "mylist": "es_mylist"}
            left[key(after)[0]] |= {to: values[to] for name, to in names.items() if before.get(name) != after.get(name)}
    return left


def as_documents(rows) -> dict:
    got = [r.asDict() for r in rows]
    assert len({r["doc_id"] for r in got}) == len(got)
    return {r.pop("doc_id"): r for r in got}


def test_bulk_lines_of_changes(spark, small_root):
    got = {(r.seq, r.sub_seq, r.line_no): r.line for r in publish_jobs.changes_bulk_export(spark, small_root).collect()}
    actions = publish_jobs.changes_to_actions(spark, small_root).collect()
    assert len(got) == sum(1 + (a.action != "delete") for a in actions)
    for a in actions:
        assert json.loads(got[a.seq, a.sub_seq, 1]) == {a.action: {"_index": a.target, "_id": a.doc_id}}
        if a.action != "delete":
            doc = json.loads(a.doc)
            assert json.loads(got[a.seq, a.sub_seq, 2]) == (doc if a.action == "index" else {"doc": doc})
    assert not any("\n" in line for line in got.values())


def test_parametric_lines(spark, scratch_dir):
    def page(cells):
        return '<div class="red_bord"><table><tbody>' + "".join(f"<tr><td>x</td>{c}</tr>" for c in cells) + "</tbody></table></div>"

    rows = [(1, "parametric", "u", None, page(["<td>A 1</td>", "<td>Q&amp;P</td>", "<td>6,802 Ω</td>", "<td>5%</td>", '<td>0.1"</td>', "", "<td>1\n W</td>"])),
            (2, "parametric", "u", None, page(["<td>B</td>"])), (3, "parametric", "u", None, None), (4, "listing", "u", None, page([])),
            (5, "parametric", "u", None, "<p>none</p>")]
    spark.createDataFrame(rows, "page_id long, layout string, url string, fetched_at timestamp, html string").write.parquet(f"{scratch_dir}/shop_pages.parquet")
    got = dict(map(tuple, extract_jobs.parametric_csv_export(spark, scratch_dir).collect()))
    assert got == {1: 'A1,Q&P,"6,802Ω",5%,"0.1""",,1W', 2: "B,,,,,,", 5: ",,,,,,"}
