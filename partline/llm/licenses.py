"""Licence notices in texts: ordered rules over words."""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from partline.llm.license_rules import NAMES, SENTENCES, SHORT_NAMES, SPDX_IDS
from partline.llm.text import map_texts

# Phrases that count wherever they stand, and their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

# Ways to state a licence, strongest first: score and the words before and after the name.
NOTICES = [
    (1.0, r"spdx license identifier ", ""),
    (0.95, r"(?:licensed|released|distributed|published|available|redistributed|provided|covered) (?:to you )?(?:under|by) "
           r"(?:either (?:of )?)?(?:the )?(?:terms of (?:the )?)?(?:an? )?", ""),
    (0.9, r"(?:subject to|governed by|under) (?:either (?:of )?)?(?:the )?(?:terms (?:and conditions )?of (?:the )?)?", ""),
    (0.85, r"(?:see|read) (?:the )?", ""),
    (0.8, r"license (?:is )?(?:the )?", ""),
    (0.7, r"(?:this|the) ", r" (?:applies|permits|grants|requires) "),
]
_NOTICES = [(score, re.compile(f" {before}$".encode()), re.compile(after.encode())) for score, before, after in NOTICES]
# Bytes before a name that can belong to its notice.
NOTICE_BYTES = 100
# Words between two names of one notice, as in "MIT or Apache-2.0".
_ALSO = re.compile(rb"(?: only| or later| or any later version)?(?: with [a-z0-9 ]{1,40}?(?:exception|note)(?: \d)*)?"
                   rb" (?:and or|and|or|with) (?:the |an? )?")
# A name or phrase without a notice around it, and a sentence of a licence's text.
PLAIN_SCORE = 0.5
SENTENCE_SCORE = 0.75
# Words of many rules; a rule is looked up by another of its words if it has one.
FREQUENT = {"license", "public", "general", "software", "source", "free", "open", "without", "provided", "distribute"}


class Rule(NamedTuple):
    priority: int        # smaller wins
    label: str
    score: float         # without a notice
    needs: float         # score of the weakest notice with which it counts
    keyword: bytes       # a word of everything that the pattern matches
    pattern: re.Pattern[bytes]


class Found(NamedTuple):
    start: int
    end: int
    label: str
    score: float
    notice: float        # score of the notice around it, or 0


def _rule(priority: int, label: str, phrase: str, score: float, needs: float) -> Rule:
    words = phrase.split()
    fixed = [w for w in words if re.fullmatch("[a-z0-9]+", w)]
    keyword = min(fixed, key=lambda w: (w in FREQUENT, -len(w)))
    form = "".join(f"(?: (?:{w[1:-1]}))?" if w[0] == "(" else f" (?:{w})" if "|" in w else f" {w}" for w in words)
    return Rule(priority, label, score, needs, keyword.encode(), re.compile(f"{form}(?= )".encode()))


def _id_label(spdx_id: str) -> str:
    """One label for all versions of a Creative Commons licence, and with or without later versions."""
    return re.sub(r"-only$|-or-later$|(?<=^cc-by)(-[a-z-]+)?-\d.*", r"\1", spdx_id.lower())


def build_rules() -> list[Rule]:
    """All rules in order of priority."""
    weakest = NOTICES[-1][0]
    forms = [(label, phrase, score, needs) for table, score, needs in (
        (NAMES, PLAIN_SCORE, 0.0), (SHORT_NAMES, 0.0, weakest), (SENTENCES, SENTENCE_SCORE, 0.0))
        for label, phrases in table.items() for phrase in phrases]
    forms += [(_id_label(i), re.sub("[^a-z0-9]+", " ", i.lower()), 0.0, weakest if re.search(r"\d", i) else 1.0) for i in SPDX_IDS]
    return [_rule(i, *form) for i, form in enumerate(forms)]


@cache
def _rules_by_keyword() -> dict[bytes, list[Rule]]:
    found: dict[bytes, list[Rule]] = {}
    for rule in build_rules():
        found.setdefault(rule.keyword, []).append(rule)
    return found


def _notice(line: bytes, start: int, end: int, last: Found | None) -> float:
    """Score of the notice around a name, or 0; a name joined to the last one shares its notice."""
    if last and last.notice and _ALSO.fullmatch(line, last.end, start):
        return last.notice
    return next((score for score, before, after in _NOTICES
                 if before.search(line, max(start - NOTICE_BYTES, 0), start) and after.match(line, end)), 0.0)


def detect(words: list[bytes]) -> list[Found]:
    """Licences that the rules find in lower-case words.  Of detections inside
    a wider one none is kept, and of equal ones the first by priority."""
    rules = _rules_by_keyword()
    # Both spellings count, and have the same length.
    near = {w.replace(b"licenc", b"licens") for w in words if w in rules or w.startswith(b"licenc")} & rules.keys()
    if not near:
        return []
    line = b" " + b" ".join(words).replace(b"licenc", b"licens") + b" "
    spots = sorted((m.start() + 1, -m.end(), rule.priority, rule) for word in near for rule in rules[word] for m in rule.pattern.finditer(line))
    left: list[Found] = []
    for start, end, _, rule in spots:
        last = left[-1] if left else None
        if last and -end <= last.end:
            continue
        notice = _notice(line, start, -end, last)
        if notice >= rule.needs:
            left.append(Found(start, -end, rule.label, max(notice, rule.score), notice))
    return left


def _words() -> bytes:
    """Byte map that lower-cases A-Z and turns all but letters and digits of
    ASCII into spaces; bytes of other characters stay."""
    kept = set(range(48, 58)) | set(range(97, 123)) | set(range(128, 256))
    return bytes(b + 32 if 65 <= b <= 90 else b if b in kept else 32 for b in range(256))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every whole text.

    Words are runs of digits, lower-cased letters and non-ASCII characters.
    Returns one row per input row: the id; ``n_words``; ``n_base``, the places
    where a phrase of ``PHRASES`` stands, with the smallest and largest word
    (from 0) at which one starts; ``base_labels``; ``labels``, which adds those
    that the rules detect; and ``score``, that of the strongest detection.

    Rules know licences by name, by SPDX identifier and by sentences of their
    texts.  A name scores by the notice around it and less without one.  Rules
    run only over texts that hold their keyword.  Of overlapping detections one
    inside another is dropped, so "GNU Lesser General Public License" adds no
    ``gpl`` from a rule; phrases always count.  A null or empty text has no
    words, no labels and score 0.
    """
    spaced = _words()
    phrase = re.compile(b"(?<= )(" + b"|".join(PHRASES) + b")(?= )")

    def scan(texts: list[str]) -> list[list]:
        rows = []
        for text in texts:
            split = text.encode().translate(spaced).split()
            line = b" " + b" ".join(split) + b" "
            base, word, at = [], -1, 0
            for m in phrase.finditer(line):
                word, at = word + line.count(b" ", at, m.start()), m.start()
                base.append((word, PHRASES[m[1]]))
            found = detect(split)
            labels = {label for _, label in base}
            rows.append((len(split), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                         ",".join(sorted(labels)), ",".join(sorted(labels | {f.label for f in found})),
                         max([PLAIN_SCORE * bool(base), *(f.score for f in found)])))
        return list(map(list, zip(*rows)))

    return map_texts(docs, scan, "n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double", id_col, text_col)
