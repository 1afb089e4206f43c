"""Secrets in texts, found through an inverted index of trigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from partline.llm.text import map_texts


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 0       # characters that ``group`` needs; shorter matches are dropped
    group: int = 0
    any_case: bool = False


# In the order in which kinds are listed where spans start together.
BASE_RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("git_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("git_fine_token", r"github_pat_[A-Za-z0-9_]{50,}"),
    Rule("lab_token", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("chat_hook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    Rule("payment_key", r"(?:sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("mail_key", r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"),
    Rule("package_token", r"(?:npm_[A-Za-z0-9]{36}|pypi-[A-Za-z0-9_-]{50,})"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,9}://[^\s/:@]{1,64}:[^\s/@]{3,64}@[^\s/@]+"),
    Rule("bearer", r"bearer [A-Za-z0-9._~+/-]{20,}=*", any_case=True),
]

# A Boolean query over trigrams: ("and" | "or", parts) or one trigram of bytes.
# An "and" without parts holds for every text.
Query = tuple[str, tuple] | bytes


def _tree_query(tree) -> Query:
    """Trigrams that any match of a parsed pattern must hold, lower-cased.

    Runs of literal characters give their trigrams.  Whatever may be absent
    or vary ends a run and adds nothing.
    """
    parts: list[Query] = []
    run = b""

    def end_run() -> None:
        nonlocal run
        parts.extend(run[i:i + 3] for i in range(len(run) - 2))
        run = b""

    for kind, value in tree:
        if kind is op.LITERAL:
            run += chr(value).lower().encode()
            continue
        end_run()
        if kind is op.BRANCH:
            parts.append(("or", tuple(_tree_query(branch) for branch in value[1])))
        elif kind is op.SUBPATTERN:
            parts.append(_tree_query(value[3]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
            parts.append(_tree_query(value[2]))
    end_run()
    return "and", tuple(parts)


def trigram_query(pattern: str) -> Query:
    """Boolean trigram query that every text with a match satisfies."""
    return _tree_query(parser.parse(pattern))


def _trigrams(query: Query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Which texts hold which of the wanted trigrams."""

    def __init__(self, texts: list[str], wanted: set[bytes]):
        data = [text.encode() for text in texts]
        self.size = len(texts)
        self.postings = {t: np.zeros(self.size, bool) for t in wanted}
        codes = {t[0] << 16 | t[1] << 8 | t[2]: t for t in wanted}
        flags = np.zeros(1 << 24, bool)
        flags[list(codes)] = True
        ends = np.cumsum([len(d) for d in data])
        row = 0
        while row < self.size:  # a few texts at a time bound the arrays
            stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + (4 << 20), side="right")))
            flat = np.frombuffer(b"".join(data[row:stop]).lower(), np.uint8).astype(np.uint32)
            code = flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]
            at = np.flatnonzero(flags[code])
            owner = np.searchsorted(ends[row:stop], at + (ends[row - 1] if row else 0), side="right") + row
            for pair in np.unique(code[at].astype(np.int64) * self.size + owner):
                self.postings[codes[int(pair) // self.size]][int(pair) % self.size] = True
            row = stop

    def candidates(self, query: Query) -> np.ndarray:
        """Flags of the texts that satisfy a query."""
        if isinstance(query, bytes):
            return self.postings[query]
        found = [self.candidates(part) for part in query[1]]
        if query[0] == "or":
            return np.logical_or.reduce(found)
        return np.logical_and.reduce(found) if found else np.ones(self.size, bool)


def _spans(rule: Rule, found: Iterator[re.Match]) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), rule.kind) for m in found if len(m[rule.group]) >= rule.least]


def find_secrets(docs: DataFrame, rules: list[Rule] = BASE_RULES + MORE_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Returns one row per input row: the id and ``secrets``, an array of
    (kind, start, end) in code points, end exclusive, by start and then in the
    order of ``rules``.  Matches of one rule do not overlap; those of different
    rules may.  A null or empty text has none.

    Each rule's mandatory trigrams form a Boolean query over an index of the
    texts at hand, and its pattern runs only over texts that satisfy it.  A rule
    without mandatory trigrams, such as a run of hex digits, scans all.
    """
    rules = list(rules)
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = set().union(*map(_trigrams, queries))
    order = {rule.kind: i for i, rule in enumerate(rules)}

    def scan(texts: list[str]) -> list[list]:
        index = TrigramIndex(texts, wanted)
        spans: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            pattern = re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
            for i in np.flatnonzero(index.candidates(query)):
                spans[i] += _spans(rule, pattern.finditer(texts[i]))
        return [[[{"kind": k, "start": a, "end": b} for a, b, k in sorted(s, key=lambda x: (x[0], order[x[2]]))]
                 for s in spans]]

    return map_texts(docs, scan, "secrets array<struct<kind: string, start: int, end: int>>", id_col, text_col)
