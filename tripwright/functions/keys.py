"""Identity hashes and dimension keys computed without a join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "<null>"
SEPARATOR = "|"


def render(column: Column) -> Column:
    """Pinned text rendering, so equal values always hash alike.

    Integers plainly, decimals with their scale (two places for amounts), booleans as true/false,
    and null as ``<null>``. Timestamps should be passed as epoch microseconds (``epoch_micros_of``),
    since their default text form depends on formatting settings.
    """
    return F.coalesce(column.cast("string"), F.lit(NULL_TOKEN))


def content_hash(columns: list[Column]) -> Column:
    """Lower-case hex MD5 of the rendered values joined by ``|``."""
    return F.md5(F.concat_ws(SEPARATOR, *[render(c) for c in columns]))


def date_key(ts: Column) -> Column:
    """Integer ``yyyymmdd`` of the calendar date."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column) -> Column:
    """Integer ``hhmm`` of the wall-clock minute."""
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")
