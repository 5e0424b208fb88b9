"""Typed monthly files, changes in reissued files, trips under way and charges, on rows worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import record
from tripwright.plans.bronze import load_monthly_files
from tripwright.plans.reports import charge_reconciliation, peak_trips_under_way

CHARGES = (
    "fare_amount extra_amount mta_tax_amount tip_amount tolls_amount improvement_surcharge_amount "
    "congestion_surcharge_amount airport_fee_amount cbd_congestion_fee_amount"
).split()


def test_monthly_files_keep_every_column_and_load_once(spark, tmp_path):
    folder, bronze = tmp_path / "landing", str(tmp_path / "bronze")
    for month, columns in {
        "2025-01": {"fare_amount": [14.2, 12345678.9, None], "tpep_pickup_datetime": [dt.datetime(1999, 1, 2, 3, 4, 5, 6)] * 3},
        "2025-03": {"fare_amount": [7], "Note": ["a"]},
    }.items():
        (folder / month).mkdir(parents=True)
        pq.write_table(pa.table(columns), folder / month / "trips.parquet")
    load_monthly_files(spark, str(folder), bronze)
    rows = load_monthly_files(spark, str(folder), bronze).orderBy("source_file", "file_row_number").collect()
    assert [(r.source_month, r.source_file, r.file_row_number) for r in rows] == [
        *[("2025-01", "2025-01/trips.parquet", n) for n in (1, 2, 3)],
        ("2025-03", "2025-03/trips.parquet", 1),
    ]
    assert len({r.loaded_at for r in rows}) == 1
    stamp = "1999-01-02 03:04:05.000006"
    assert [json.loads(r.raw_record) for r in rows] == [
        {"fare_amount": 14.2, "tpep_pickup_datetime": stamp},
        {"fare_amount": 12345678.9, "tpep_pickup_datetime": stamp},
        {"fare_amount": None, "tpep_pickup_datetime": stamp},
        {"fare_amount": 7, "Note": "a"},
    ]
    assert "12345678.9" in rows[1].raw_record


def test_peak_trips_under_way(spark):
    def at(day, hour, minute=0, micro=0):
        return dt.datetime(2025, 1, day, hour, minute, 0, micro)

    trips = [
        (at(1, 8), at(1, 9)),
        (at(1, 9), at(1, 10)),  # starts as the first one ends
        (at(1, 9, 30, 7), at(1, 9, 31)),
        (at(1, 23), at(2, 1)),
        (at(2, 5), at(3, 0)),  # ends at midnight, so not under way on the third
    ]
    found = peak_trips_under_way(spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2025, 1, 1), 2, at(1, 9, 30, 7)),
        (dt.date(2025, 1, 2), 1, at(2, 0)),
    ]


def test_charge_reconciliation(spark):
    rows = [("2025-01", 1, total, *([Decimal(1)] * 9)) for total in (Decimal(9), Decimal("9.50"), Decimal(7))]
    schema = "source_month string, vendor_id bigint, " + ", ".join(f"{c} decimal(12,2)" for c in ["total_amount", *CHARGES])
    found = charge_reconciliation(spark.createDataFrame(rows, schema)).collect()
    assert list(map(tuple, found)) == [("2025-01", 1, 3, 2, Decimal("0.50"), Decimal("2.00"))]
