"""Search analysis of offer text as ``Column`` expressions (JVM-side).

Analysis maps full-width punctuation to ASCII, upper-cases, folds accents
and splits into tokens: maximal runs of letters, digits and ``_``, with
every Han character a token of its own.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from partline.functions.text import col_of

# Full-width punctuation and the ASCII each maps to (same position); the
# full-width backslash and apostrophe map to a double quote, the middle dot
# to a space.
PUNCT_FROM = "！＂＃＄％＆（）＊＋，－．／：；＜＝＞？＠［］＾＿｛｜｝～＼＇·"
PUNCT_TO = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~\"\" "

# Letters without a Unicode decomposition that still fold to one ASCII letter.
EXTRA_FOLDS = {"Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ł": "L", "ł": "l",
               "Ħ": "H", "ħ": "h", "Ŧ": "T", "ŧ": "t", "ı": "i"}
# Letters that fold to two ASCII letters.
PAIR_FOLDS = {"Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss", "Þ": "TH",
              "þ": "th"}

TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}_&&[^\p{IsHan}]]+"


def _single_folds() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode
    decompositions over the Latin-1 Supplement, Latin Extended and
    Latin Extended Additional blocks."""
    src, dst = [], []
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch)
                       if not unicodedata.combining(c))
        if len(base) == 1 and base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    for ch, base in EXTRA_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _single_folds()


def normalize_text(c) -> Column:
    """Punctuation mapped, upper-cased and accent-folded text."""
    t = F.translate(col_of(c), PUNCT_FROM, PUNCT_TO)
    t = F.upper(t)
    t = F.translate(t, FOLD_FROM, FOLD_TO)
    for ch, pair in PAIR_FOLDS.items():
        t = F.replace(t, F.lit(ch), F.lit(pair.upper()))
    return t


def analyze(c) -> Column:
    """Token array of a text; NULL or empty text gives no tokens."""
    return F.coalesce(
        F.regexp_extract_all(normalize_text(c), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"))
