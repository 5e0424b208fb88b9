"""Fact rows worked out by hand: date and time keys, and codes that no list has."""

from conftest import MISSING, bronze_rows, record
from tripwright.plans.gold import fact_trips
from tripwright.plans.silver import silver_trips
from tripwright.plans.staging import staged_trips


def test_keys_and_unlisted_codes(spark):
    codes = spark.createDataFrame(
        [(s, c, "name", None) for s, listed in (("vendor", (-1, 1)), ("payment_type", (-1, 1)), ("rate_code", (-1, 1))) for c in listed],
        "code_set string, code bigint, name string, description string",
    )
    records = [record(), record(VendorID=9, tip_amount=1.0), record(RatecodeID=MISSING, payment_type=None, tip_amount=2.0)]
    rows = {float(r.tip_amount): r for r in fact_trips(silver_trips(staged_trips(bronze_rows(spark, records))), codes).collect()}
    assert {tip: (r.vendor_id, r.payment_type_id, r.rate_code_id) for tip, r in rows.items()} == {
        2.3: (1, 1, 1),
        1.0: (-1, 1, 1),
        2.0: (1, -1, -1),
    }
    first = rows[2.3]
    assert (first.pickup_date_key, first.pickup_time_key, first.dropoff_date_key, first.dropoff_time_key) == (20250115, 800, 20250115, 812)
