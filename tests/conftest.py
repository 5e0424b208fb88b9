import datetime as dt
import json
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


BASE_RECORD = {
    "VendorID": 1,
    "tpep_pickup_datetime": 1736928000000000,  # 2025-01-15 08:00:00
    "tpep_dropoff_datetime": 1736928750000000,  # 2025-01-15 08:12:30
    "passenger_count": 1.0,
    "trip_distance": 2.5,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 132,
    "DOLocationID": 48,
    "payment_type": 1,
    "fare_amount": 14.2,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.3,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 18.0,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}

MISSING = object()


def record(**changes):
    """The base trip record as JSON text with keys changed, or removed when set to MISSING."""
    r = dict(BASE_RECORD)
    for k, v in changes.items():
        if v is MISSING:
            r.pop(k, None)
        else:
            r[k] = v
    return json.dumps(r)


def bronze_rows(spark, records, month="2025-01", loaded_at=dt.datetime(2025, 3, 1, 6, 0)):
    """A Bronze DataFrame with one row per record text, in one file of ``month``."""
    rows = [
        (month, f"{month}/yellow_tripdata_{month}-c000.parquet", i + 1, loaded_at, rec)
        for i, rec in enumerate(records)
    ]
    return spark.createDataFrame(
        rows, "source_month string, source_file string, file_row_number bigint, loaded_at timestamp_ntz, raw_record string"
    )
