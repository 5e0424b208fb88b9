"""Typing of raw trip values: numbers, flags, labels and timestamps.

Everything here is a Column expression over Spark built-ins, so it runs inside whole-stage codegen
and never depends on the session time zone: timestamps are wall-clock ``timestamp_ntz`` values and
are converted to and from epoch numbers by interval arithmetic against the NTZ epoch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.config import AMOUNT_TYPE, DURATION_TYPE

# Plain decimal text with an optional sign. Exponents, spaces, line breaks, commas, NaN and empty
# text do not match.
PLAIN_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Text of digits only is read as an epoch, like a JSON number.
DIGITS_PATTERN = r"^[0-9]+$"

# Text timestamps: yyyy-MM-dd, optionally followed by a space or T, HH:mm:ss and a fraction.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"

# Representable wall-clock range, years 1 to 9999, in epoch microseconds.
MIN_EPOCH_MICROS = -62135596800000000
MAX_EPOCH_MICROS = 253402300799999999


def plain_number_text(text: Column) -> Column:
    """The text if it is a plain decimal number, else null."""
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text)


def to_amount(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Text to a decimal, rounding half away from zero; junk or overflow gives null, not an error."""
    return plain_number_text(text).try_cast(data_type)


def to_whole_number(text: Column) -> Column:
    """Text to a 64-bit whole number, rounding half away from zero; null when it does not fit."""
    return plain_number_text(text).try_cast("decimal(38,0)").try_cast("bigint")


def apply_null_policy(
    columns: dict[str, Column],
    zero_means_null: list[str],
    defaults: dict[str, tuple[object, str]],
) -> dict[str, Column]:
    """Standardise missing values: a zero that means "not captured" becomes null and is never
    imputed, and absent values with a known meaning get a default of the column's own type
    (``defaults`` maps a column to ``(value, type)``). Columns not named are returned unchanged."""
    out = dict(columns)
    for name in zero_means_null:
        out[name] = F.nullif(out[name], F.lit(0).cast("bigint"))
    for name, (value, data_type) in defaults.items():
        out[name] = F.coalesce(out[name], F.lit(value).cast(data_type))
    return out


def normalize_flag(text: Column) -> Column:
    """Trimmed, upper-cased Y is true and N is false; anything else, null included, is null."""
    t = F.upper(F.trim(text))
    return F.when(t == "Y", F.lit(True)).when(t == "N", F.lit(False))


def normalize_label(text: Column, placeholders: list[str], default: str) -> Column:
    """Trim spaces; null and placeholder labels (exact case) become ``default``."""
    t = F.trim(text)
    return F.when(t.isNull() | t.isin(placeholders), F.lit(default)).otherwise(t)


def epoch_micros_of(ts: Column) -> Column:
    """Whole microseconds since 1970-01-01 00:00 wall clock, for a ``timestamp_ntz``."""
    seconds = (ts - F.expr(EPOCH_NTZ)).cast("decimal(24,6)")
    return (seconds * F.lit(1000000)).cast("bigint")


def whole_seconds_minutes(start: Column, end: Column) -> Column:
    """Minutes between two wall-clock timestamps, counting whole-second boundaries crossed."""
    return minutes_between(epoch_micros_of(start), epoch_micros_of(end))


def year_month_of(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp or date, built from calendar fields."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds (wall clock) to ``timestamp_ntz``, by adding to the NTZ epoch."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def floor_to_second(micros: Column) -> Column:
    """Epoch microseconds floored to a whole second (exact long arithmetic)."""
    return micros - F.pmod(micros, F.lit(1000000))


def minutes_between(start_micros: Column, end_micros: Column) -> Column:
    """Minutes between two times, counting whole-second boundaries crossed, to 6 places."""
    diff = (floor_to_second(end_micros) - floor_to_second(start_micros)).cast("decimal(20,0)")
    return F.round(diff / F.lit(60000000), 6).cast(DURATION_TYPE)


def _epoch_micros_exact(whole: Column) -> Column:
    """Epoch micros of a whole number of any size; the unit follows the magnitude."""
    a = F.abs(whole)
    micros = (
        # Beyond 1e21 no unit lands in the representable range; skip the arithmetic.
        F.when(a >= F.lit(Decimal(10**21)), F.lit(None))
        .when(a >= F.lit(10**17), F.floor(whole / F.lit(1000)))
        .when(a >= F.lit(10**14), whole)
        .when(a >= F.lit(10**11), whole * F.lit(1000))
        .otherwise(whole * F.lit(1000000))
    )
    in_range = micros.between(F.lit(MIN_EPOCH_MICROS), F.lit(MAX_EPOCH_MICROS))
    return F.when(in_range, micros.cast("bigint"))


def _epoch_micros_digits(n: Column) -> Column:
    """Epoch micros of a non-negative whole number below 1e18 (always in range)."""
    return (
        F.when(n >= F.lit(10**17), F.call_function("div", n, F.lit(1000)))
        .when(n >= F.lit(10**14), n)
        .when(n >= F.lit(10**11), n * F.lit(1000))
        .otherwise(n * F.lit(1000000))
    )


def trip_timestamp_micros(value_type: Column, text: Column) -> Column:
    """Epoch microseconds (wall clock) of a raw trip timestamp, or null.

    A JSON number, or text of digits only, is rounded to a whole number and read as an epoch in
    nanoseconds (|n| >= 1e17), microseconds (>= 1e14), milliseconds (>= 1e11) or seconds;
    nanoseconds are cut to microseconds and results outside years 1 to 9999 are null. Other text
    must look like ``yyyy-MM-dd[( |T)HH:mm:ss[.fraction]]``. Anything else, null or absent gives null.

    ``value_type`` (the variant type name) is only evaluated for values that are neither plain
    digits nor timestamp text, so the common shapes take the long-arithmetic paths.
    """
    is_number = value_type.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        F.when(text.rlike(r"^[0-9]{1,18}$"), _epoch_micros_digits(text.cast("bigint")))
        .when(text.rlike(TIMESTAMP_TEXT_PATTERN), epoch_micros_of(text.try_cast("timestamp_ntz")))
        .when(is_number | text.rlike(DIGITS_PATTERN), _epoch_micros_exact(text.try_cast("decimal(38,0)")))
    )


def parse_trip_timestamp(value_type: Column, text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a raw trip timestamp (see ``trip_timestamp_micros``)."""
    return micros_to_ntz(trip_timestamp_micros(value_type, text))
