"""Typing, timestamps, identities and quality labels on small hand-built trip records."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import MISSING, bronze_rows, record
from tripwright.functions.parsing import to_amount, trip_timestamp_micros
from tripwright.plans.staging import parsed_timestamps, staged_trips


def stage(spark, records, month="2025-01"):
    return staged_trips(bronze_rows(spark, records, month)).orderBy("file_row_number").collect()


def test_base_row_is_valid(spark):
    (row,) = stage(spark, [record()])
    assert row.dq_issue is None
    assert row.pickup_datetime == dt.datetime(2025, 1, 15, 8, 0)
    assert row.dropoff_datetime == dt.datetime(2025, 1, 15, 8, 12, 30)
    assert row.trip_duration_minutes == Decimal("12.500000")
    assert row.fare_amount == Decimal("14.20")
    assert row.is_store_and_forward is False
    assert len(row.trip_id) == 32 and len(row.source_record_id) == 32


def test_epoch_units_and_text_give_one_trip(spark):
    rows = stage(
        spark,
        [
            record(tpep_pickup_datetime=1736928000),
            record(tpep_pickup_datetime=1736928000000),
            record(tpep_pickup_datetime=1736928000000000),
            record(tpep_pickup_datetime=1736928000000000000),
            record(tpep_pickup_datetime="2025-01-15 08:00:00"),
            record(tpep_pickup_datetime="2025-01-15T08:00:00"),
            record(tpep_pickup_datetime="1736928000"),
            record(tpep_pickup_datetime="1736928000000000000"),
            record(tpep_pickup_datetime=1736928000.4),
        ],
    )
    assert {r.pickup_datetime for r in rows} == {dt.datetime(2025, 1, 15, 8, 0)}
    assert len({r.trip_id for r in rows}) == 1
    assert all(r.dq_issue is None for r in rows)


def test_out_of_range_epochs_are_null(spark):
    rows = stage(spark, [record(tpep_pickup_datetime=10**21), record(tpep_pickup_datetime="9" * 25)])
    assert [r.pickup_datetime for r in rows] == [None, None]
    assert [r.dq_issue for r in rows] == ["missing_timestamp", "missing_timestamp"]


def test_epoch_magnitude_boundary(spark):
    seconds, millis = stage(
        spark, [record(tpep_pickup_datetime=99999999999), record(tpep_pickup_datetime=100000000000)]
    )
    assert seconds.pickup_datetime.year == 5138
    assert millis.pickup_datetime.year == 1973
    assert seconds.dq_issue == millis.dq_issue == "pickup_outside_source_month"


def test_passenger_zero_absent_and_null_share_identity(spark):
    rows = stage(spark, [record(passenger_count=0), record(passenger_count=MISSING), record(passenger_count=None)])
    assert {r.passenger_count for r in rows} == {None}
    assert len({r.trip_id for r in rows}) == 1
    assert all(r.dq_issue is None for r in rows)


def test_numeric_text_and_junk(spark):
    one, two = stage(spark, [record(passenger_count="1.0"), record(passenger_count="two")])
    assert one.passenger_count == 1 and one.dq_issue is None
    assert two.dq_issue == "invalid_numeric" and two.has_invalid_numeric


def test_rate_code_defaults(spark):
    absent, unlisted, junk = stage(spark, [record(RatecodeID=MISSING), record(RatecodeID=7), record(RatecodeID="x")])
    assert absent.rate_code_id == 99 and absent.dq_issue is None
    assert unlisted.rate_code_id == 7 and unlisted.dq_issue is None
    assert junk.dq_issue == "invalid_numeric"


@pytest.mark.parametrize("tip", ["abc", "", "NaN", 1e10, "12,50", " 2.30"])
def test_junk_charge_is_invalid_numeric(spark, tip):
    (row,) = stage(spark, [record(tip_amount=tip)])
    assert row.dq_issue == "invalid_numeric"


def test_tip_absent_or_zero_same_identity(spark):
    a, b = stage(spark, [record(tip_amount=MISSING), record(tip_amount=0)])
    assert a.tip_amount == b.tip_amount == Decimal("0.00")
    assert a.trip_id == b.trip_id


def test_negative_tip_passes_negative_fare_rejected(spark):
    tip, fare = stage(spark, [record(tip_amount=-1), record(fare_amount=-1)])
    assert tip.dq_issue is None
    assert fare.dq_issue == "negative_amount"


def test_rounding_half_away_from_zero(spark):
    up, down = stage(spark, [record(fare_amount=1.005), record(tip_amount="-1.005")])
    assert up.fare_amount == Decimal("1.01")
    assert down.tip_amount == Decimal("-1.01")


def test_missing_fare_or_total(spark):
    rows = stage(spark, [record(fare_amount=MISSING), record(total_amount=None)])
    assert [r.dq_issue for r in rows] == ["missing_amount", "missing_amount"]


def test_airport_fee_spellings(spark):
    upper, lower, both = stage(
        spark,
        [
            record(Airport_fee=1.75),
            record(Airport_fee=MISSING, airport_fee=1.75),
            record(Airport_fee=1.75, airport_fee=5.0),
        ],
    )
    assert upper.airport_fee_amount == lower.airport_fee_amount == both.airport_fee_amount == Decimal("1.75")


def test_store_flag(spark):
    y, x = stage(spark, [record(store_and_fwd_flag=" y "), record(store_and_fwd_flag="x")])
    assert y.is_store_and_forward is True and y.dq_issue is None
    assert x.is_store_and_forward is None and x.dq_issue is None
    assert y.trip_id != x.trip_id


@pytest.mark.parametrize("dropoff", [MISSING, "junk", "pending", "0000-00-00 00:00:00", None])
def test_missing_timestamp(spark, dropoff):
    (row,) = stage(spark, [record(tpep_dropoff_datetime=dropoff)])
    assert row.dq_issue == "missing_timestamp"


def test_pickup_before_file_month(spark):
    (row,) = stage(spark, [record(tpep_pickup_datetime="2024-12-31 23:59:59")])
    assert row.dq_issue == "pickup_outside_source_month"


def test_month_crossing_trip_is_valid(spark):
    (row,) = stage(
        spark, [record(tpep_pickup_datetime="2025-01-31 23:55:00", tpep_dropoff_datetime="2025-02-01 00:05:00")]
    )
    assert row.dq_issue is None


def test_durations(spark):
    rows = stage(
        spark,
        [
            record(tpep_dropoff_datetime=1736928000000000),
            record(tpep_pickup_datetime="2025-01-15 08:00:00.1", tpep_dropoff_datetime="2025-01-15 08:00:00.9"),
            record(tpep_pickup_datetime="2025-01-15 08:00:00.9", tpep_dropoff_datetime="2025-01-15 08:00:01.1"),
            record(tpep_dropoff_datetime=1736928000000000 + 86400 * 10**6),
            record(tpep_dropoff_datetime=1736928000000000 + 86401 * 10**6),
        ],
    )
    assert rows[0].dq_issue == "non_positive_duration"
    assert rows[1].dq_issue is None and rows[1].trip_duration_minutes == Decimal("0")
    assert rows[2].dq_issue is None and rows[2].trip_duration_minutes == Decimal("0.016667")
    assert rows[3].dq_issue is None
    assert rows[4].dq_issue == "duration_over_24h"


def test_locations_and_distances(spark):
    rows = stage(
        spark,
        [
            record(PULocationID=1),
            record(PULocationID=265),
            record(PULocationID=0),
            record(DOLocationID=266),
            record(PULocationID=MISSING),
            record(trip_distance=0),
            record(trip_distance=500.004),
            record(trip_distance=-0.01),
            record(trip_distance=MISSING),
            record(trip_distance=500.01),
            record(PULocationID=0, fare_amount=-1),
        ],
    )
    labels = [r.dq_issue for r in rows]
    assert labels == [
        None,
        None,
        "invalid_location",
        "invalid_location",
        "invalid_location",
        None,
        None,
        "invalid_distance",
        "invalid_distance",
        "distance_over_500_miles",
        "invalid_location",
    ]


def test_session_time_zone_does_not_change_values(spark):
    rec = record(tpep_pickup_datetime="2025-03-09 02:30:00", tpep_dropoff_datetime="2025-03-09 02:45:00")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = stage(spark, [rec], month="2025-03")[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = stage(spark, [rec], month="2025-03")[0]
    assert ny.trip_id == utc.trip_id
    assert ny.trip_duration_minutes == utc.trip_duration_minutes == Decimal("15.000000")
    assert ny.pickup_datetime == dt.datetime(2025, 3, 9, 2, 30)


def test_lineage_does_not_change_trip_id(spark):
    a = stage(spark, [record()], month="2025-01")[0]
    other = bronze_rows(spark, [record(), record()], loaded_at=dt.datetime(2025, 9, 1))
    b, c = staged_trips(other).orderBy("file_row_number").collect()
    assert a.trip_id == b.trip_id == c.trip_id
    assert b.source_record_id != c.source_record_id


@pytest.mark.parametrize("text, amount", [("2.30", "2.30"), ("2.30\n", None), ("1e3", None), ("-.5", "-0.50")])
def test_only_plain_decimal_text_is_a_number(spark, text, amount):
    value = spark.createDataFrame([(text,)], "t string").select(to_amount(F.col("t"))).first()[0]
    assert (None if value is None else str(value)) == amount


def test_eighteen_digit_nanoseconds_are_cut_exactly(spark):
    row = spark.createDataFrame([("123456789012345000",)], "t string")
    assert row.select(trip_timestamp_micros(F.lit("BIGINT"), F.col("t"))).first()[0] == 123456789012345


@pytest.mark.parametrize("step", [staged_trips, parsed_timestamps])
def test_every_generated_method_is_small_enough_to_be_compiled(spark, capsys, step):
    step(bronze_rows(spark, [record()])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
