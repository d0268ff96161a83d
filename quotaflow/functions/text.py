"""Text column functions: accent folding, white-space stripping, blank tests,
and the key extractors used to match documents across systems."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the spreadsheet tooling understood it: Unicode white space
# plus the ASCII file/group/record/unit separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """Map every character whose canonical decomposition starts with ASCII
    letters to those ASCII letters. Built from the Unicode database, so the
    table follows the rule rather than a hand-written list."""
    src, dst, multi = [], [], []
    for cp in range(0x80, 0x3000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        ascii_part = decomposed.encode("ascii", "ignore").decode("ascii")
        if len(ascii_part) == 1:
            src.append(ch)
            dst.append(ascii_part)
        elif len(ascii_part) > 1:
            multi.append((ch, ascii_part))
    return "".join(src), "".join(dst), multi


def fold_accents(c: Column) -> Column:
    """Canonical decomposition, then every non-ASCII character dropped:
    'Núñez' -> 'Nunez', 'ß' disappears; null stays null."""
    src, dst, multi = _fold_tables()
    out = F.translate(c, src, dst)
    for ch, rep in multi:
        out = F.regexp_replace(out, ch, rep)
    return F.regexp_replace(out, r"[^\x00-\x7F]", "")


def is_blank(c: Column) -> Column:
    """Null, or after stripping white space '', '-' or 'nan' in any case."""
    s = F.lower(strip_ws(c))
    return c.isNull() | s.isin("", "-", "nan")


def non_blank_text(c: Column) -> Column:
    """True for a value that is neither null nor empty once stripped."""
    return c.isNotNull() & (strip_ws(c) != F.lit(""))


def clean_invoice_no(c: Column) -> Column:
    """The CRM invoice number up to its first space ('F001-1 copia' -> 'F001-1')."""
    return F.substring_index(c, " ", 1)


def extract_order_ref(c: Column) -> Column:
    """First case-sensitive 'OPCI-<digits>' in a text, else null."""
    return F.regexp_substr(c, F.lit("OPCI-[0-9]+"))


def join_key(*parts: Column) -> Column:
    """'a-b' document number; null when any part is null."""
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("-"))
        out.append(p)
    return F.concat(*out)


def fold_name(c: Column) -> Column:
    """Comparison form of a person name: accents folded, trimmed, lower case;
    null as ''."""
    return F.lower(strip_ws(fold_accents(F.coalesce(c, F.lit("")))))
