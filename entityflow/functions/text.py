"""Text helpers: CSV cleaning and SQL LIKE matching, as built-in column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column) -> Column:
    """Clean a text for the CSV export, in this order:

    remove every backslash, double quote and CR; replace each LF with the two
    characters backslash and ``n``; remove code points above U+FFFF; wrap the text in
    double quotes when a comma remains; strip leading and trailing characters at or
    below U+0020 (a quoted text keeps the spaces inside its quotes). Null stays null.
    """
    t = F.translate(c, '\\"\r', "")
    t = F.replace(t, F.lit("\n"), F.lit("\\n"))
    t = F.regexp_replace(t, r"[\x{10000}-\x{10FFFF}]", "")
    t = F.when(t.contains(","), F.concat(F.lit('"'), t, F.lit('"'))).otherwise(t)
    return F.regexp_replace(t, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def like_regex(pattern: str, case_sensitive: bool = True) -> str:
    """A Java regex equal to SQL ``LIKE pattern``: ``%`` any run, ``_`` one character,
    every other character itself (no escape character)."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(ch if ch.isalnum() else re.escape(ch))
    flags = "(?s)" if case_sensitive else "(?siu)"
    return flags + r"\A" + "".join(parts) + r"\z"


def like(c: Column, pattern: str, case_sensitive: bool = True) -> Column:
    """SQL LIKE over whole texts, compared by code point."""
    return c.rlike(like_regex(pattern, case_sensitive))
