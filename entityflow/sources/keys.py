"""Key files: one primary id per line, landed one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_line(line) -> object:
    """A key line is kept unless it is empty, whitespace-only, or starts with ``#``."""
    return line.isNotNull() & ~line.rlike(r"^\s*$") & ~line.startswith("#")


def read_keys(key_lines: DataFrame, org: str, entity: str) -> DataFrame:
    """Keys of one entity's key files: ``(file_name, line_no, key)``.

    Kept lines stay exactly as written: no trimming, case kept, repeats kept. Copies of
    the same line (same org, file and line number) count once.
    """
    return (
        key_lines.where((F.col("org") == org) & (F.col("entity") == entity))
        .dropDuplicates(["org", "file_name", "line_no"])
        .where(kept_line(F.col("line")))
        .select("file_name", "line_no", F.col("line").alias("key"))
    )
