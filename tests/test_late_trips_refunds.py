"""Late trips and refunds on small made-up trips, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from conftest import record
from pyspark.sql import functions as F

from tripwright.plans.refunds import revenue_after_refunds
from tripwright.plans.warehouse import WarehouseStore
from tripwright.sources.tables import new_workspace

LANDED = "source_file string, file_row_number bigint, delivered_at timestamp_ntz, record string"


def trip(month, day, zone=5, **changes):
    at = [f"2025-{month:02d}-{day:02d} {time}" for time in ("10:00:00", "10:20:00")]
    return record(**{"tpep_pickup_datetime": at[0], "tpep_dropoff_datetime": at[1], "PULocationID": zone, **changes})


def landed(spark, month, records):
    """One file of ``month``, delivered on the fifth of the next."""
    delivered = dt.datetime(2025, month + 1, 5)
    return spark.createDataFrame([(f"2025-{month:02d}/c0.parquet", i + 1, delivered, r) for i, r in enumerate(records)], LANDED)


def store_of(spark, *files):
    store = WarehouseStore(spark, new_workspace(spark, "late"))
    store.load_code_lists(spark.createDataFrame([("vendor", 1, "one", "")], "code_set string, code int, name string, description string"))
    for rows in files:
        load(store, rows)
    return store


def load(store, rows):
    store.load_bronze(rows)
    store.incremental_silver()
    store.incremental_rejected()
    store.incremental_fact()


def contents(store):
    silver = sorted((r.source_month, r.source_file[:7], r.file_row_number) for r in store.silver_trips().collect())
    rejected = sorted((r.source_month, r.file_row_number, r.dq_issue) for r in store.rejected_trips().collect())
    fact = sorted((r.source_month, r.source_file[:7]) for r in store.fact_trips().collect())
    return silver, rejected, fact


JANUARY = [trip(1, 3), trip(1, 4)]
# Rows 1 and 3 are one late trip, row 2 is held by January, row 4 breaks another rule, row 5 comes too early.
FEBRUARY = [trip(1, 9), trip(1, 4), trip(1, 9), trip(1, 9, trip_distance=900), trip(3, 1), trip(2, 1)]
LATE = "pickup_outside_source_month"
RECOVERED = (
    [("2025-01", "2025-01", 1), ("2025-01", "2025-01", 2), ("2025-01", "2025-02", 1), ("2025-02", "2025-02", 6)],
    [("2025-02", i, LATE) for i in (2, 3, 4, 5)],
    [("2025-01", "2025-01"), ("2025-01", "2025-01"), ("2025-01", "2025-02"), ("2025-02", "2025-02")],
)


def test_late_trips_are_booked_in_their_month_once(spark):
    store = store_of(spark, landed(spark, 1, JANUARY), landed(spark, 2, FEBRUARY))
    (found,) = store.recover_late_trips().collect()
    assert (found.source_month, found.file_month, found.file_row_number, found.dq_issue) == ("2025-01", "2025-02", 1, None)
    assert contents(store) == RECOVERED
    assert store.recover_late_trips().count() == 1 and contents(store) == RECOVERED
    # The next loads read the last one again.
    load(store, landed(spark, 2, FEBRUARY))
    assert contents(store) == RECOVERED
    load(store, landed(spark, 3, [trip(3, 2), trip(1, 9)]))
    silver, rejected, _ = contents(store)
    assert len(silver) == 5 and ("2025-03", 2, LATE) in rejected and len(rejected) == 5


def test_recovery_empties_a_month_of_rejected_trips_and_completes_a_stopped_run(spark):
    store = store_of(spark, landed(spark, 1, JANUARY), landed(spark, 2, [trip(1, 9), trip(2, 1)]))
    before = [spark.createDataFrame(df.collect(), df.schema) for df in (store.fact_trips(), store.rejected_trips())]
    store.recover_late_trips()
    silver, rejected, fact = contents(store)
    assert len(silver) == len(fact) == 4 and rejected == []
    # As if the run had stopped after it wrote Silver.
    for df, name in zip(before, ("gold/fact_trips", "silver/rejected")):
        df.write.mode("overwrite").partitionBy("source_month").parquet(store.path(name))
    assert len(contents(store)[1]) == 1
    store.recover_late_trips()
    assert contents(store) == (silver, rejected, fact)


def test_recovered_trips_do_not_hide_loads_that_silver_lacks(spark):
    store = store_of(spark, landed(spark, 1, JANUARY))
    store.load_bronze(landed(spark, 2, [trip(2, 1)]))
    store.load_bronze(landed(spark, 3, [trip(1, 9), trip(3, 1)]))
    store.incremental_rejected()
    store.recover_late_trips()
    store.incremental_silver()
    store.incremental_fact()
    assert [r[0] for r in contents(store)[0]] == ["2025-01"] * 3 + ["2025-02", "2025-03"]
    assert store.fact_trips().count() == 5


def test_each_refund_cancels_one_trip_alike(spark):
    ddl = (
        "source_month string, vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "pickup_location_id bigint, dropoff_location_id bigint, total_amount decimal(12,2)"
    )

    def rows(*given):
        start = dt.datetime(2025, 1, 1)
        made = [(month, vendor, start, start, zone, 1, Decimal(money)) for month, vendor, zone, money in given]
        return spark.createDataFrame(made, ddl)

    paid = rows(("a", 1, 1, "10.10"), ("a", 1, 1, "10.10"), ("a", None, 2, "5"), ("a", 1, 3, "7"), ("a", 1, 3, "0"), ("b", 1, 1, "1"))
    # One for two equal trips, one more than there are trips, one of another zone, and one in a month without trips.
    back = rows(("a", 1, 1, "-10.10"), ("a", None, 2, "-5"), ("a", None, 2, "-5"), ("a", 1, 4, "-7"), ("c", 1, 1, "-1"))
    found = {r[0]: tuple(r[1:]) for r in revenue_after_refunds(paid, back).collect()}
    assert found == {
        "a": (5, 4, 2, Decimal("32.20"), Decimal("17.10")),
        "b": (1, 0, 0, Decimal("1.00"), Decimal("1.00")),
        "c": (0, 1, 0, Decimal("0.00"), Decimal("0.00")),
    }
    assert revenue_after_refunds(paid.where(F.lit(False)), back.where(F.lit(False))).count() == 0
