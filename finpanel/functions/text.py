"""Text helpers: Unicode trimming, NFC normalisation and URL slugs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.strip() sees it, in a Java regex class: ASCII
# space and controls, Unicode separators (no-break and ideographic spaces too),
# U+0085 and the information separators U+001C..U+001F.
_WS = r"[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]"


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"\A{_WS}+|{_WS}+\z", "")


@F.pandas_udf(T.StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def nfc(col: Column) -> Column:
    """Unicode NFC normalisation.

    Spark has no normalisation function, so this is an Arrow-batched pandas
    helper (one vectorised call per batch, no per-row Python dispatch).
    """
    from finpanel.session import ship_package

    ship_package()
    return _nfc(col)


def collapse_ws(col: Column) -> Column:
    """Rendered text: runs of white space become one space, then trimmed."""
    return unicode_trim(F.regexp_replace(col, rf"{_WS}+", " "))


def fold_vietnamese(text: str) -> str:
    """Drop diacritics from Latin letters; 'đ' becomes 'd' (driver-side helper)."""
    decomposed = unicodedata.normalize("NFD", text.replace("đ", "d").replace("Đ", "D"))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _fold_tables() -> tuple[str, str]:
    """Translate tables from every precomposed Latin letter of the Latin-1,
    Latin Extended-A/B and Latin Extended Additional blocks to its base letter,
    built by rule from the Unicode decomposition."""
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for code in range(lo, hi):
            ch = chr(code)
            base = fold_vietnamese(ch)
            if len(base) == 1 and base != ch and base.isascii():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_tables()


def slugify(name: Column) -> Column:
    """URL slug of a name: NFC, lower case, Vietnamese letters folded to ASCII,
    spaces to '-', only a-z 0-9 '-' kept, runs of '-' collapsed and trimmed.
    A null name gives ''."""
    folded = F.translate(F.lower(nfc(name)), _FOLD_SRC + "đĐ", _FOLD_DST + "dd")
    # Combining marks left over (from letters without a precomposed form) are dropped.
    folded = F.regexp_replace(folded, r"\p{M}", "")
    dashed = F.regexp_replace(folded, " ", "-")
    kept = F.regexp_replace(dashed, "[^a-z0-9-]", "")
    collapsed = F.regexp_replace(kept, "-+", "-")
    trimmed = F.regexp_replace(collapsed, "^-+|-+$", "")
    return F.coalesce(trimmed, F.lit(""))
