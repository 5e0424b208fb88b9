"""Landed inputs: the trip file rows, the zone lookup CSV lines and the code lists.

The landing tables are read with an explicit column selection so that Parquet scans prune columns,
and month ranges are turned into a range predicate on ``source_file`` that Parquet can push down.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRIP_FILES = "trip_files"
ZONE_CSV_LINES = "zone_csv_lines"
TRIP_CODES = "trip_codes"

_MONTH = re.compile(r"^(\d{4})-(\d{2})(-\d{2})?$")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def parse_month(value: str) -> dt.date:
    """First day of the month of ``yyyy-MM`` or ``yyyy-MM-dd`` (the day is ignored)."""
    m = _MONTH.match(str(value).strip())
    if not m:
        raise ValueError(f"not a month: {value!r}; expected yyyy-MM or yyyy-MM-dd")
    year, month = int(m.group(1)), int(m.group(2))
    if not 1 <= month <= 12:
        raise ValueError(f"not a month: {value!r}")
    return dt.date(year, month, 1)


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def month_range(start: str, end: str) -> list[str]:
    """Inclusive list of ``yyyy-MM`` months; fails, before any I/O, when end precedes start."""
    first, last = parse_month(start), parse_month(end)
    if last < first:
        raise ValueError(f"month range ends before it starts: {start} > {end}")
    months, d = [], first
    while d <= last:
        months.append(f"{d.year:04d}-{d.month:02d}")
        d = _next_month(d)
    return months


def file_month(source_file: Column) -> Column:
    """Trip month of a landed file: the leading ``yyyy-MM`` of its relative path."""
    return F.substring(source_file, 1, 7)


def in_month_range(source_file: Column, months: list[str]) -> Column:
    """Predicate for files whose month is in ``months`` (a contiguous, validated range).

    The string range on the path is pushed down to the Parquet scan; the exact month test keeps
    the result right for any path shape.
    """
    upper = _next_month(parse_month(months[-1]))
    upper_text = f"{upper.year:04d}-{upper.month:02d}"
    return (
        (source_file >= F.lit(months[0]))
        & (source_file < F.lit(upper_text))
        & file_month(source_file).between(months[0], months[-1])
    )


def scan_month_range(landed: DataFrame, start: str, end: str) -> DataFrame:
    """Every landed trip row whose file month lies in [start, end], tagged with that month.

    All deliveries and exact repeats are kept. The range is validated before the plan is built.
    """
    months = month_range(start, end)
    return landed.where(in_month_range(F.col("source_file"), months)).select(
        file_month(F.col("source_file")).alias("source_month"),
        "source_file",
        "file_row_number",
        "delivered_at",
        "record",
    )


def current_zone_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest copy of the zone lookup (greatest ``fetched_at``)."""
    latest = lines.select(F.max("fetched_at")).scalar()
    return lines.where(F.col("fetched_at") == latest)


# One CSV field after its comma: a double-quoted field ("" stands for one quote) or unquoted text.
CSV_FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'


def csv_fields(line: Column, count: int) -> list[Column]:
    """The first ``count`` fields of a CSV line, by position.

    Quoted fields are unquoted and keep their spaces; an empty unquoted field is null and a quoted
    empty field is the empty string. Missing trailing fields are null.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    out = []
    for i in range(count):
        f = F.get(raw, i)
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        unquoted = F.regexp_replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), '""', '"')
        out.append(F.when(quoted, unquoted).when(f == "", F.lit(None)).otherwise(f))
    return out
