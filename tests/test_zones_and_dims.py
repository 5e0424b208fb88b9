"""Zone lookup parsing and cleaning, and the generated date and time dimensions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripwright.plans import gold, silver
from tripwright.plans.warehouse import validate_code_lists
from tripwright.sources.landing import csv_fields


def zone_lines(spark, lines, fetched_at=dt.datetime(2026, 5, 1, 5)):
    rows = [("taxi_zone_lookup.csv", fetched_at, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, fetched_at timestamp_ntz, line_number bigint, line string")


HEADER = "LocationID,Borough,Zone,service_zone"


def test_csv_fields_quotes_and_nulls(spark):
    lines = zone_lines(
        spark,
        [HEADER, '1,"Bor, ough","Say ""hi""",', '2,,"",x', '" 7 ",  A ,B', "3,a,b,c,extra"],
    )
    rows = silver.bronze_zones(lines).orderBy("line_number").collect()
    assert [(r.location_id, r.borough, r.zone, r.service_zone) for r in rows] == [
        ("1", "Bor, ough", 'Say "hi"', None),
        ("2", None, "", "x"),
        (" 7 ", "  A ", "B", None),
        ("3", "a", "b", "c"),
    ]


def test_only_latest_copy_is_current(spark):
    old = zone_lines(spark, [HEADER, "1,Old,Old,Old"], dt.datetime(2025, 3, 1))
    new = zone_lines(spark, [HEADER, "1,New,New,New"], dt.datetime(2026, 5, 1))
    rows = silver.bronze_zones(old.unionByName(new)).collect()
    assert [r.borough for r in rows] == ["New"]


def test_silver_zones_rules(spark):
    lines = zone_lines(
        spark,
        [
            HEADER,
            "7,Zeta,Seven,Core",
            '" 7 ",Alpha,Seven,Core',
            "x,Bad,Bad,Bad",
            ",NoId,NoId,NoId",
            "8,N/A,Unknown,",
            "9,n/a,   ,Unknown",
            "266,Far,Away,Edge",
        ],
    )
    bronze = silver.bronze_zones(lines)
    rows = {r.location_id: r for r in silver.silver_zones(bronze).collect()}
    assert sorted(rows) == [7, 8, 9, 266]
    assert rows[7].borough == "Alpha"
    assert (rows[8].borough, rows[8].zone_name, rows[8].service_zone) == ("Unknown", "Unknown", "Unknown")
    assert (rows[9].borough, rows[9].zone_name, rows[9].service_zone) == ("n/a", "", "Unknown")
    quality = {r.line_number: r for r in silver.zone_lookup_quality(bronze).collect()}
    assert quality[2].outcome == "duplicate_id" and quality[3].outcome == "kept"
    assert quality[4].outcome == quality[5].outcome == "invalid_id"
    assert quality[6].placeholder_labels == 3 and quality[7].placeholder_labels == 1


def test_dim_zone_airports(spark):
    lines = zone_lines(spark, [HEADER, "1,A,Air,X", "2,B,Land,X", "132,C,Air2,X", "138,D,Air3,X"])
    rows = {r.location_id: r.is_airport for r in gold.dim_zone(silver.silver_zones(silver.bronze_zones(lines))).collect()}
    assert rows == {1: True, 2: False, 132: True, 138: True}


def test_dim_date(spark):
    rows = gold.dim_date(spark).collect()
    assert len(rows) == 730
    assert sum(r.is_weekend for r in rows) == 208
    by_day = {r.date_day: r for r in rows}
    d = by_day[dt.date(2025, 12, 29)]
    assert (d.year, d.week_of_year, d.day_of_week, d.day_name) == (2025, 1, 1, "Lunes")
    assert by_day[dt.date(2025, 3, 1)].month_name == "Marzo"
    assert by_day[dt.date(2025, 3, 1)].date_key == 20250301
    assert by_day[dt.date(2025, 3, 2)].day_name == "Domingo"
    assert len({r.date_key for r in rows}) == 730


def test_dim_time(spark):
    rows = gold.dim_time(spark).collect()
    assert len(rows) == 1440
    periods = {}
    for r in rows:
        periods[r.day_period] = periods.get(r.day_period, 0) + 1
    assert periods == {"Madrugada": 360, "Mañana": 360, "Tarde": 360, "Noche": 360}
    assert sum(r.is_rush_hour for r in rows) == 420
    r = [x for x in rows if x.time_key == 905][0]
    assert (r.hour, r.minute, r.time_label) == (9, 5, "09:05")


def test_empty_first_csv_field_keeps_the_others_in_place(spark):
    row = spark.createDataFrame([(",Brightwater,No Id Row,Outer Zone",)], "line string")
    fields = row.select(*[f.alias(f"f{i}") for i, f in enumerate(csv_fields(F.col("line"), 4))]).first()
    assert tuple(fields) == (None, "Brightwater", "No Id Row", "Outer Zone")


def test_unknown_code_set_is_refused(spark):
    codes = spark.createDataFrame([("colour", 1, "Rojo", None)], "code_set string, code bigint, name string, description string")
    with pytest.raises(ValueError, match="malformed code list"):
        validate_code_lists(codes)
