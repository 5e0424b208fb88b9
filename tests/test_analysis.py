"""Analyses, zone history, final hours and compaction on small made-up trips, with results worked out by hand."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.operators.incremental import merge_into_table
from tripwright.plans import analysis
from tripwright.plans.compaction import compact, finish_compaction
from tripwright.sources.tables import folder_names, move_folder
from tripwright.streaming.final_hours import final_hours, start_final_hours

TRIP = "trip_id string, source_month string, pickup_datetime timestamp_ntz, pickup_location_id bigint, dropoff_location_id bigint, total_amount decimal(12,2)"


def trips(spark, rows):
    """Trips from (pickup time, pickup zone, dropoff zone, total)."""
    made = [(f"t{i}", f"{t:%Y-%m}", t, a, b, Decimal(str(m))) for i, (t, a, b, m) in enumerate(rows)]
    return spark.createDataFrame(made, TRIP)


def at(month, day, hour=0, minute=0):
    return dt.datetime(2025, month, day, hour, minute)


def test_every_subtotal_is_the_sum_of_its_own_group(spark):
    rows = [(at(1, 1), 1, 2, 10), (at(1, 1, 5), 1, 2, 2.5), (at(1, 2), 2, 2, 1), (at(2, 2), 3, 2, 4), (at(2, 3), 9, 2, 8)]
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "location_id bigint, borough string")
    borough = {1: "A", 2: "A", 3: "B", 9: None}
    expected = defaultdict(lambda: [0, Decimal(0), set()])
    for t, zone, _, money in rows:
        m, b = f"{t:%Y-%m}", borough[zone]
        for key in [("total", None, None, None), ("month", m, None, None), ("borough", None, b, None), ("month_borough", m, b, None),
                    ("borough_zone", None, b, zone), ("month_borough_zone", m, b, zone)]:
            e = expected[key]
            e[0], e[1] = e[0] + 1, e[1] + Decimal(str(money))
            e[2].add(t.date())
    found = analysis.revenue_subtotals(trips(spark, rows), zones).collect()
    assert {tuple(r[:4]): (r.trips, r.revenue, r.active_days) for r in found} == {k: (n, m, len(d)) for k, (n, m, d) in expected.items()}
    assert len(found) == len(expected)
    (none,) = analysis.revenue_subtotals(trips(spark, rows).limit(0), zones).collect()
    assert tuple(none) == ("total", None, None, None, 0, 0, 0)


def test_a_shift_in_fares_is_reported_and_equal_months_are_not(spark):
    rng = random.Random(1)
    january = [rng.randint(5, 60) for _ in range(900)]
    rows = [(at(1, 3), 1, 1, m) for m in january] + [(at(2, 3), 1, 1, m) for m in january * 2] + [(at(4, 3), 1, 1, m + 9) for m in january]
    found = analysis.month_drift(trips(spark, rows), ["total_amount"]).orderBy("source_month").collect()
    assert [(r.source_month, r.previous_month, r.has_drifted) for r in found] == [("2025-02", "2025-01", False), ("2025-04", "2025-02", True)]
    gap = max(abs(sum(x <= v for x in january) - sum(x + 9 <= v for x in january)) / 900 for v in range(80))
    assert found[0].gap == 0 and found[1].gap == pytest.approx(gap, abs=1e-12)


def test_zone_importance_matches_repeated_steps(spark):
    moves = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 5), (5, 1)]
    zones = spark.createDataFrame([(1, "one")], "location_id bigint, zone_name string")
    found = analysis.zone_importance(trips(spark, [(at(1, 1), a, b, 1) for a, b in moves]), zones).collect()
    share = {z: 0.2 for z in range(1, 6)}
    for _ in range(400):
        given = {z: 0.03 for z in share}
        for z in share:
            to = [b for a, b in moves if a == z] or list(share)
            for b in to:
                given[b] += 0.85 * share[z] / len(to)
        share = given
    assert {r.location_id: r.importance for r in found} == pytest.approx(share, rel=1e-9)
    assert [(r.location_id, r.zone_name, r.departures, r.arrivals) for r in found if r.location_id in (1, 4)] == [(1, "one", 3, 2), (4, None, 0, 1)]
    assert analysis.zone_importance(trips(spark, []), zones).count() == 0


def division_cost(series, cuts):
    """Cost of one way to divide a series, by the rule as it is stated."""
    n, edges = len(series), [0, *cuts, len(series)]
    price = 3 * math.log(n) * max(1, np.mean(np.diff(series) ** 2) / 2 / np.mean(series))
    parts = [(b - a, sum(series[a:b])) for a, b in zip(edges, edges[1:])]
    return sum(-2 * t * math.log(t / days) for days, t in parts if t) + price * len(cuts)


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(3)
    for levels in ((5, 9, 2), (4, 4, 4), (0, 6, 6), (1, 0, 0)):
        series = np.concatenate([rng.poisson(level, 8) for level in levels]).astype(float)
        if not series.any():
            continue
        ways = [c for k in range(4) for c in itertools.combinations(range(1, 24), k) if all(b - a >= 6 for a, b in zip((0, *c), (*c, 24)))]
        best = min(ways, key=lambda c: (round(division_cost(series, c), 6), len(c), c))
        assert analysis.cheapest_cuts(series, least_days=6) == list(best)


def test_a_jump_in_demand_is_found_on_its_day(spark):
    days = [at(1, 1) + dt.timedelta(days=i) for i in range(120)]
    rows = [(d, 1, 1, 1) for i, d in enumerate(days) for _ in range(3 if i < 70 else 12)] + [(d, 2, 1, 1) for d in days for _ in range(3)]
    found = analysis.zone_demand_breaks(trips(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, days[70].date(), 3.0, 12.0)]
    assert analysis.zone_demand_breaks(trips(spark, [])).count() == 0


def plain_final_hours(loads):
    """Final hours by the rule as it is stated, one load after another; the last value is the trips of open hours."""
    running, result, closed, latest = defaultdict(lambda: [0, 0]), {}, set(), None
    for load in loads:
        for t, money in load:
            hour = t.replace(minute=0)
            kept = result.setdefault((hour, True), [0, 0]) if hour in closed else running[hour]
            kept[0], kept[1] = kept[0] + 1, kept[1] + money
            latest = max(latest or t, t)
        last = latest - dt.timedelta(days=1) - dt.timedelta(hours=1)
        for hour in [h for h in running if h <= last]:
            result[hour, False] = running.pop(hour)
        closed |= {h for h in (at(1, 1) + dt.timedelta(hours=i) for i in range(-300, 1500)) if h <= last}
    return {k: tuple(v) for k, v in result.items()}, sum(n for n, _ in running.values())


def test_each_hour_is_sent_once_and_late_trips_are_apart(spark, tmp_path):
    rng = random.Random(8)
    loads = [[(at(1, 2) + dt.timedelta(days=2 * i, minutes=rng.randint(-5000, 2000)), rng.randint(1, 50)) for _ in range(60)] for i in range(8)]
    schema = "pickup_datetime timestamp_ntz, loaded_at timestamp_ntz, total_amount decimal(12,2)"
    for first, last, files in ((0, 3, 1), (3, 8, 2)):
        for i in range(first, last):
            rows = [(t, at(6, 1 + i), Decimal(m)) for t, m in loads[i]]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/loads/{i}")
        start_final_hours(spark, f"{tmp_path}/loads", schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint", max_files_per_trigger=files).awaitTermination()
    expected, still_open = plain_final_hours(loads)
    found = {(r.hour_start, r.is_late): (r.trips, r.revenue) for r in final_hours(spark, f"{tmp_path}/out").collect()}
    assert found == expected and any(late for _, late in found)
    assert sum(n for n, _ in found.values()) + still_open == 480


def test_compacted_months_keep_their_rows_and_reads_skip_files(spark, tmp_path):
    rng = random.Random(9)
    rows = [(at(rng.choice((1, 2)), rng.randint(1, 28), rng.randint(0, 23)), rng.choice([161] * 30 + list(range(1, 200))), 1, i) for i in range(6000)]
    table, path = trips(spark, rows), f"{tmp_path}/trips"
    table.repartition(9).write.partitionBy("source_month").parquet(path)

    def stored():
        return spark.read.schema(TRIP).parquet(path).select(*table.columns)

    compact(spark, path, TRIP, tile_bytes=5000)
    assert stored().exceptAll(table).isEmpty() and stored().count() == 6000
    name = F.col("_metadata.file_path")
    files = spark.read.schema(TRIP).parquet(path).groupBy("source_month", name.alias("file")).agg(
        F.min(F.to_date("pickup_datetime")).alias("d0"), F.max(F.to_date("pickup_datetime")).alias("d1"),
        F.min("pickup_location_id").alias("z0"), F.max("pickup_location_id").alias("z1"),
    ).collect()
    for month in ("2025-01", "2025-02"):
        of_month = [f for f in files if f.source_month == month]
        assert 4 <= len(of_month) <= 9
        for day in (3, 25):
            assert sum(f.d0 <= dt.date(2025, int(month[-1]), day) <= f.d1 for f in of_month) < len(of_month)
        for zone in (5, 190):
            assert sum(f.z0 <= zone <= f.z1 for f in of_month) < len(of_month)

    # A stop between the two renames of a month: its old folder is out, the new one not yet in.
    move_folder(spark, f"{path}/source_month=2025-02", f"{path}-replaced/stopped/source_month=2025-02")
    table.where("source_month = '2025-02'").write.partitionBy("source_month").parquet(f"{path}-compacted/stopped")
    finish_compaction(spark, path)
    compact(spark, path, TRIP)
    assert stored().exceptAll(table).isEmpty() and stored().count() == 6000
    assert folder_names(spark, path, "source_month=") == ["source_month=2025-01", "source_month=2025-02"]


@pytest.mark.parametrize("when_matched", ["update", "ignore"])
def test_a_merge_reads_only_the_months_of_its_batch(spark, tmp_path, when_matched):
    path = f"{tmp_path}/trips"
    trips(spark, [(at(1, 1), 1, 1, 1), (at(2, 1), 2, 2, 2)]).write.partitionBy("source_month").parquet(path)
    for part in (tmp_path / "trips" / "source_month=2025-01").glob("part-*"):
        part.write_bytes(b"unreadable on purpose")
    for crc in (tmp_path / "trips" / "source_month=2025-01").glob(".part-*"):
        crc.unlink()
    target = spark.read.schema(TRIP).parquet(path)
    batch = trips(spark, [(at(2, 3), 7, 7, 7), (at(2, 1), 5, 5, 5)])
    written = merge_into_table(target, batch, path, "trip_id", when_matched, key_decides_partition=True)
    assert written == ["2025-02"]
    zones = {r.trip_id: r.pickup_location_id for r in spark.read.schema(TRIP).parquet(path).where("source_month = '2025-02'").collect()}
    assert zones == {"t0": 7, "t1": 5 if when_matched == "update" else 2}
