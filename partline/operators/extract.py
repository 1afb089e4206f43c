"""Extraction over stored pages ``(page_id, url, html)``.

One job, :func:`extract_records`, runs a selector profile over every page in
Arrow batches: a row selector picks zero or more record elements and field
selectors pick values inside each.  Values come back as raw strings (or
string lists) and are cleaned afterwards with native column functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import urldefrag, urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partline.functions.html import HTML_SPACE, anchors, compile_selector, parse_html, select
from partline.session import ship_with_tasks

ship_with_tasks()


@dataclass(frozen=True)
class Field:
    """A value inside a record element.

    ``selector`` is relative to the record ("" is the record itself); a
    leading ``^sel`` first climbs to the closest ancestor matching ``sel``
    and the rest selects inside it.  ``attr`` reads an attribute instead of
    the text.  ``many`` returns every match as a list; ``split_br`` returns
    the text pieces separated by ``<br>`` of the chosen match.  ``index``
    picks the n-th match (from 0; negative counts from the end) instead of
    the first.  A selector starting with ``//`` is taken from the page root,
    for page-level values repeated on every record.
    """

    selector: str = ""
    attr: str | None = None
    many: bool = False
    split_br: bool = False
    index: int = 0


@dataclass(frozen=True)
class Profile:
    """Row selector plus named fields.

    ``rows`` of ``:root`` makes the whole page one record.  ``skip_rows``
    drops leading records, ``skip_inside`` drops records below an ancestor
    matching it and ``skip_hidden`` drops records that they or an element
    around them hide with ``display: none``.
    """

    name: str
    rows: str
    fields: dict = field(default_factory=dict)
    skip_rows: int = 0
    skip_inside: str | None = None
    skip_hidden: bool = False

    def schema(self) -> T.StructType:
        cols = [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                T.StructField("record", T.IntegerType()), T.StructField("status", T.IntegerType())]
        for name, f in self.fields.items():
            kind = T.ArrayType(T.StringType()) if (f.many or f.split_br) else T.StringType()
            cols.append(T.StructField(name, kind))
        return T.StructType(cols)


def _closest(node, steps):
    from partline.functions.html import _matches
    n = node.parent
    while n is not None and n.tag != "#root":
        if _matches(n, steps[-1][1]):
            return n
        n = n.parent
    return None


def _split_br(node):
    pieces, cur = [], []
    stack = list(reversed(node.children))
    while stack:
        c = stack.pop()
        if isinstance(c, str):
            cur.append(c)
        elif c.tag == "br":
            pieces.append(" ".join("".join(cur).split()))
            cur = []
        elif c.tag not in ("script", "style"):
            stack.extend(reversed(c.children))
    pieces.append(" ".join("".join(cur).split()))
    return pieces


def _root_of(node):
    while node.parent is not None:
        node = node.parent
    return node


def _hidden(node) -> bool:
    while node is not None:
        if "display:none" in (node.attrs.get("style") or "").replace(" ", "").lower():
            return True
        node = node.parent
    return False


def _field_value(row, f: Field):
    base, sel = row, f.selector
    if sel.startswith("//"):
        base, sel = _root_of(row), sel[2:].strip()
    elif sel.startswith("^"):
        head, _, rest = sel[1:].partition(" ")
        base = _closest(row, compile_selector(head))
        sel = rest.strip()
        if base is None:
            return [] if (f.many or f.split_br) else None
    found = [base] if not sel else select(base, sel)
    read = (lambda n: n.attrs.get(f.attr)) if f.attr else (lambda n: n.text())
    if f.many:
        return [read(n) for n in found]
    try:
        chosen = found[f.index]
    except IndexError:
        return [] if f.split_br else None
    return _split_br(chosen) if f.split_br else read(chosen)


def _records(root, profile: Profile, skip):
    """Field values of every record of ``profile`` in a parsed page."""
    rows = [root] if profile.rows == ":root" else select(root, profile.rows)
    rows = rows[profile.skip_rows:]
    if skip:
        rows = [r for r in rows if _closest(r, skip) is None]
    if profile.skip_hidden:
        rows = [r for r in rows if not _hidden(r)]
    return [{k: _field_value(r, f) for k, f in profile.fields.items()} for r in rows]


def _run_profiles(batches, profiles: dict, names: list[str]):
    """Parse each page once and run every profile over it."""
    import pandas as pd
    skips = {k: compile_selector(p.skip_inside) if p.skip_inside else None
             for k, p in profiles.items()}
    for pdf in batches:
        out = {k: [] for k in ["page_id", "url", "layout", "record", "status"] + names}
        for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            try:
                root = parse_html(html)
            except Exception:
                root = None
            for layout, profile in profiles.items():
                try:
                    records = [] if root is None else _records(root, profile, skips[layout])
                    status = 0
                except Exception:
                    records, status = [], 1
                if not records:
                    records, status = [{}], 1
                for i, rec in enumerate(records):
                    out["page_id"].append(page_id)
                    out["url"].append(url)
                    out["layout"].append(layout)
                    out["record"].append(i)
                    out["status"].append(status)
                    for k in names:
                        out[k].append(rec.get(k))
        yield pd.DataFrame(out)


def extract_layouts(pages: DataFrame, profiles: dict) -> DataFrame:
    """Records of several page layouts in one pass over the pages: each page
    is parsed once and every profile runs on it.  Rows carry ``layout``;
    fields a layout lacks are NULL.  A page where a layout finds no record
    gives one row with status 1 for that layout."""
    fields = {}
    for profile in profiles.values():
        for f in profile.schema().fields[4:]:
            fields.setdefault(f.name, f.dataType)
    schema = T.StructType(
        [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
         T.StructField("layout", T.StringType()), T.StructField("record", T.IntegerType()),
         T.StructField("status", T.IntegerType())] +
        [T.StructField(k, v) for k, v in fields.items()])
    names = list(fields)
    return pages.select("page_id", "url", "html").mapInPandas(
        lambda it: _run_profiles(it, profiles, names), schema)


def extract_records(pages: DataFrame, profile: Profile) -> DataFrame:
    """Records of ``profile`` from every page; a page whose rows cannot be
    found gives one record with status 1 and empty fields."""
    return extract_layouts(pages, {profile.name: profile}).drop("layout")


def _page_links(batches):
    import pandas as pd
    for pdf in batches:
        ids, pos, links = [], [], []
        for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            n = 0
            for href in anchors(html):
                v = href.strip(HTML_SPACE)
                low = v.lower()
                if not v or v.startswith("#") or low.startswith("javascript:") \
                        or low.startswith("mailto:"):
                    continue
                try:
                    link = urldefrag(urljoin(url or "", v))[0]
                except ValueError:
                    continue
                ids.append(page_id)
                pos.append(n)
                links.append(link)
                n += 1
        if ids:
            yield pd.DataFrame({"page_id": ids, "position": pos, "link": links})


def extract_links(pages: DataFrame) -> DataFrame:
    """``(page_id, position, link)``: every anchor as an absolute URL without
    fragment, in document order."""
    return pages.select("page_id", "url", "html").mapInPandas(
        _page_links, "page_id bigint, position int, link string")
