"""Staging: type, standardise, identify and label every Bronze trip row.

The raw record is parsed once, by one JSON pass into a struct of the keys staging reads; each
value is read as its JSON text (timestamps keep their JSON type), so a JSON null and an absent key
behave the same. It all happens row by row over Bronze: no shuffle and no Python.

The work is cut into steps by ``fence``. Spark makes one method of each step, and the JVM compiles no method of
more than 8,000 bytes: it interprets it, many times slower.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.config import (
    AIRPORT_FEE_KEYS,
    AMOUNT_TYPE,
    DROPOFF_KEY,
    MAX_DISTANCE_MILES,
    MAX_DURATION_MINUTES,
    MAX_ZONE_ID,
    MIN_ZONE_ID,
    NUMERIC_FIELDS,
    PICKUP_KEY,
    RATE_CODE_NOT_REPORTED,
    STAGED_COLUMNS,
    STORE_FLAG_KEY,
    TRIP_ID_COLUMNS,
    ZERO_DEFAULT_CHARGES,
)
from tripwright.functions.keys import content_hash
from tripwright.operators.fence import fence
from tripwright.functions.parsing import (
    apply_null_policy,
    micros_to_ntz,
    minutes_between,
    normalize_flag,
    to_amount,
    to_whole_number,
    trip_timestamp_micros,
    year_month_of,
)

LINEAGE = ["source_month", "source_file", "file_row_number", "loaded_at"]
_RAW = "__raw"

_COLUMNS: dict[str, tuple[object, object]] = {}


def _reused(name: str, build):
    """Build a staging expression once per SparkContext and reuse it.

    Staging is a few hundred column expressions; building them costs a JVM round trip each, about
    a second per DataFrame. Unresolved Column expressions are immutable and refer to columns by
    name only, so the same objects serve every DataFrame of the session.
    """
    sc = SparkContext._active_spark_context
    entry = _COLUMNS.get(name)
    if entry is None or entry[0] is not sc:
        entry = (sc, build())
        _COLUMNS[name] = entry
    return entry[1]

# Every raw key the staging reads, in source spelling. Timestamps are kept as VARIANT so their
# JSON type (number or text) stays known; everything else is read as its JSON text.
_TEXT_KEYS = [k for k, _, _ in NUMERIC_FIELDS if k != "airport_fee"] + AIRPORT_FEE_KEYS + [STORE_FLAG_KEY]
_VARIANT_KEYS = [PICKUP_KEY, DROPOFF_KEY]


def _safe(key: str) -> str:
    """Field name inside the parsed struct; keys differing only by case get distinct names."""
    return "k_" + "".join(f"_{c.lower()}" if c.isupper() else c for c in key)


def _struct_ddl(names: list[str], variant_names: set[str]) -> str:
    return "struct<" + ",".join(f"`{n}`:{'variant' if n in variant_names else 'string'}" for n in names) + ">"


def parse_raw_record(raw_record: Column) -> Column:
    """The raw record parsed once: a struct of the keys staging reads.

    Matching of keys is exact (case-sensitive). A key that is absent or holds JSON null gives a
    null text; timestamps keep their JSON type as a VARIANT. Fields are then renamed by position
    so that spellings differing only by case stay separate columns.
    """
    keys = _TEXT_KEYS + _VARIANT_KEYS
    parsed = F.from_json(raw_record, _struct_ddl(keys, set(_VARIANT_KEYS)))
    return parsed.cast(_struct_ddl([_safe(k) for k in keys], {_safe(k) for k in _VARIANT_KEYS}))


def with_raw_fields(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the parsed record struct attached."""
    return bronze.withColumn(_RAW, _reused("raw", lambda: parse_raw_record(F.col("raw_record"))))


def field_text(raw: Column, key: str) -> Column:
    """A top-level value as text; null when the key is absent or holds JSON null."""
    value = raw.getField(_safe(key))
    if key in _VARIANT_KEYS:
        return F.try_variant_get(value, "$", "string")
    return value


def field_type(raw: Column, key: str) -> Column:
    """JSON type name of a timestamp value (``BIGINT``, ``STRING``, ``VOID`` ...); null if absent."""
    return F.schema_of_variant(raw.getField(_safe(key)))


def raw_text(raw: Column, key: str) -> Column:
    """Raw text of a numeric field; the airport fee takes the capitalised spelling first."""
    if key == "airport_fee":
        return F.coalesce(*[field_text(raw, k) for k in AIRPORT_FEE_KEYS])
    return field_text(raw, key)


def typed_columns(v: Column) -> dict[str, Column]:
    """The 17 numeric fields and the flag, typed and defaulted, plus ``has_invalid_numeric``.

    Malformed means present but not convertible, judged before defaults, so a zero passenger
    count or an absent rate code is never an error while a junk rate code is.
    """
    cols: dict[str, Column] = {}
    invalid = []
    for key, name, kind in NUMERIC_FIELDS:
        text = raw_text(v, key)
        value = to_whole_number(text) if kind == "id" else to_amount(text)
        cols[name] = value
        invalid.append(text.isNotNull() & value.isNull())
    has_invalid = invalid[0]
    for cond in invalid[1:]:
        has_invalid = has_invalid | cond
    # Zero passengers is an uncaptured value; an absent rate code is "not reported"; an absent
    # charge was not charged. Fare and total get no default.
    cols = apply_null_policy(
        cols,
        zero_means_null=["passenger_count"],
        defaults={
            "rate_code_id": (RATE_CODE_NOT_REPORTED, "bigint"),
            **{name: (0, AMOUNT_TYPE) for name in ZERO_DEFAULT_CHARGES},
        },
    )
    cols["is_store_and_forward"] = normalize_flag(field_text(v, STORE_FLAG_KEY))
    cols["has_invalid_numeric"] = has_invalid
    return cols


PICKUP_US, DROPOFF_US = "__pickup_us", "__dropoff_us"


def timestamp_micros_columns(v: Column) -> dict[str, Column]:
    """Pickup and dropoff as epoch microseconds (wall clock)."""
    return {
        PICKUP_US: trip_timestamp_micros(field_type(v, PICKUP_KEY), field_text(v, PICKUP_KEY)),
        DROPOFF_US: trip_timestamp_micros(field_type(v, DROPOFF_KEY), field_text(v, DROPOFF_KEY)),
    }


def _with_micros(df: DataFrame) -> DataFrame:
    """``df`` with the parsed record's two times as epoch microseconds in its place, one step for each."""
    for name in (PICKUP_US, DROPOFF_US):
        df = fence(df.withColumn(name, _reused(name, lambda name=name: timestamp_micros_columns(F.col(_RAW))[name])))
    return df.drop(_RAW)


def _with_timestamps(df: DataFrame) -> DataFrame:
    """Timestamps and duration from the micros columns (computed once, reused three times)."""
    return df.withColumns(
        _reused(
            "timestamps",
            lambda: {
                "pickup_datetime": micros_to_ntz(F.col(PICKUP_US)),
                "dropoff_datetime": micros_to_ntz(F.col(DROPOFF_US)),
                "trip_duration_minutes": minutes_between(F.col(PICKUP_US), F.col(DROPOFF_US)),
            },
        )
    )


TYPED_OUTPUT = [
    "vendor_id", "passenger_count", "trip_distance_miles", "rate_code_id", "is_store_and_forward",
    "pickup_location_id", "dropoff_location_id", "payment_type_id", "fare_amount", "extra_amount",
    "mta_tax_amount", "tip_amount", "tolls_amount", "improvement_surcharge_amount", "total_amount",
    "congestion_surcharge_amount", "airport_fee_amount", "cbd_congestion_fee_amount",
    "has_invalid_numeric",
]


def typed_fields(bronze: DataFrame) -> DataFrame:
    """Typed non-time fields of each Bronze row, keyed by position."""
    df = with_raw_fields(bronze)
    cols = typed_columns(F.col(_RAW))
    return fence(df.select(*[cols[c].alias(c) for c in TYPED_OUTPUT], "source_file", "file_row_number"))


def parsed_timestamps(bronze: DataFrame) -> DataFrame:
    """Pickup, dropoff and duration in minutes of each Bronze row, keyed by position."""
    micros = _with_micros(with_raw_fields(bronze.select("source_file", "file_row_number", "raw_record")).drop("raw_record"))
    return fence(_with_timestamps(micros)).select(
        "pickup_datetime", "dropoff_datetime", "trip_duration_minutes", "source_file", "file_row_number"
    )


def trip_id_column() -> Column:
    """Content identity: MD5 over the standardised attributes, never the lineage.

    Timestamps enter as their epoch microseconds, which staging already holds.
    """
    micros = {"pickup_datetime": PICKUP_US, "dropoff_datetime": DROPOFF_US}
    return content_hash([F.col(micros.get(name, name)) for name in TRIP_ID_COLUMNS])


def source_record_id_column() -> Column:
    """Physical identity: MD5 over the file and the row number."""
    return content_hash([F.col("source_file"), F.col("file_row_number")])


def quality_label() -> Column:
    """First of the ten ordered rules a typed row breaks, or null when valid."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    dist = F.col("trip_distance_miles")
    fare, total = F.col("fare_amount"), F.col("total_amount")
    return (
        F.when(F.col("has_invalid_numeric"), "invalid_numeric")
        .when(pickup.isNull() | dropoff.isNull(), "missing_timestamp")
        .when(year_month_of(pickup) != F.col("source_month"), "pickup_outside_source_month")
        .when(dropoff <= pickup, "non_positive_duration")
        .when(F.col("trip_duration_minutes") > MAX_DURATION_MINUTES, "duration_over_24h")
        .when(
            pu.isNull() | ~pu.between(MIN_ZONE_ID, MAX_ZONE_ID) | do.isNull() | ~do.between(MIN_ZONE_ID, MAX_ZONE_ID),
            "invalid_location",
        )
        .when(dist.isNull() | (dist < 0), "invalid_distance")
        .when(dist > MAX_DISTANCE_MILES, "distance_over_500_miles")
        .when(fare.isNull() | total.isNull(), "missing_amount")
        .when((fare < 0) | (total < 0), "negative_amount")
    )


def staged_trips(bronze: DataFrame) -> DataFrame:
    """The 29-column staged view of every Bronze row; the raw payload is dropped.

    The payload is parsed once into a struct. The last step is fenced too, so that downstream filters on the
    label do not evaluate it again.
    """
    typed_select = _reused(
        "typed",
        lambda: [
            *[F.col(c) for c in LINEAGE],
            *[e.alias(n) for n, e in typed_columns(F.col(_RAW)).items()],
            F.struct(*[F.col(_RAW).getField(_safe(k)).alias(_safe(k)) for k in _VARIANT_KEYS]).alias(_RAW),
        ],
    )
    labels = _reused(
        "labels",
        lambda: [
            F.col("*"),
            trip_id_column().alias("trip_id"),
            source_record_id_column().alias("source_record_id"),
            quality_label().alias("dq_issue"),
        ],
    )
    typed = fence(with_raw_fields(bronze).select(*typed_select))
    return fence(_with_timestamps(_with_micros(typed)).select(*labels).select(*STAGED_COLUMNS))


def trip_identity(bronze: DataFrame) -> DataFrame:
    """Content and physical identity of each Bronze row."""
    return staged_trips(bronze).select("source_file", "file_row_number", "trip_id", "source_record_id")


def trip_quality_labels(bronze: DataFrame) -> DataFrame:
    """First broken quality rule of each Bronze row, or null."""
    return staged_trips(bronze).select("source_file", "file_row_number", "dq_issue")
