"""Column functions: each takes and returns ``pyspark.sql.Column`` built from Spark built-ins only."""

from tripwright.functions.parsing import (
    apply_null_policy,
    epoch_micros_of,
    micros_to_ntz,
    minutes_between,
    normalize_flag,
    normalize_label,
    parse_trip_timestamp,
    plain_number_text,
    to_amount,
    to_whole_number,
    trip_timestamp_micros,
    whole_seconds_minutes,
    year_month_of,
)
from tripwright.functions.keys import content_hash, date_key, time_key

__all__ = [
    "apply_null_policy",
    "content_hash",
    "date_key",
    "epoch_micros_of",
    "normalize_flag",
    "normalize_label",
    "parse_trip_timestamp",
    "micros_to_ntz",
    "minutes_between",
    "plain_number_text",
    "time_key",
    "to_amount",
    "to_whole_number",
    "trip_timestamp_micros",
    "whole_seconds_minutes",
    "year_month_of",
]
