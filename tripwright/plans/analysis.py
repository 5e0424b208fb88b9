"""Analyses of the trip tables: revenue with subtotals, drift between months, central zones and breaks in demand."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.config import SUM_TYPE
from tripwright.operators.lookup import bounded_broadcast
from tripwright.plans.reports import with_pickup_zone
from tripwright.sources.tables import computed_once

#: Levels of the revenue report and what each groups by.
REVENUE_LEVELS = {
    "month": ("source_month",),
    "borough": ("pickup_borough",),
    "month_borough": ("source_month", "pickup_borough"),
    "borough_zone": ("pickup_borough", "pickup_location_id"),
    "month_borough_zone": ("source_month", "pickup_borough", "pickup_location_id"),
}


def revenue_subtotals(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and days with trips for every month, borough and pickup zone, their subtotals and the total.

    Trips are summed by month, zone and day first. Only that small table is expanded into the levels.
    """
    day = F.to_date("pickup_datetime").alias("day")
    sums = fact.groupBy("source_month", "pickup_location_id", day).agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    daily = computed_once(with_pickup_zone(sums, zones, ["borough"]))
    figures = [
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        F.count_distinct("day").alias("active_days"),
    ]
    names = ["source_month", "pickup_borough", "pickup_location_id"]
    types = dict(daily.dtypes)
    missing = [F.lit(None).cast(types[c]).alias(c) for c in names]
    total = daily.agg(*figures).select(F.lit("total").alias("level"), *missing, "trips", "revenue", "active_days")
    # A level is known by its columns, since a null borough may be a group of its own.
    number = {sum(4 >> names.index(c) for c in names if c not in by): level for level, by in REVENUE_LEVELS.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in number.items() for x in pair]), F.grouping_id().cast("int"))
    grouped = daily.groupingSets([[F.col(c) for c in by] for by in REVENUE_LEVELS.values()], *names).agg(level.alias("level"), *figures)
    return total.unionByName(grouped)


DRIFT_MEASURES = ["trip_distance_miles", "trip_duration_minutes", "fare_amount", "tip_amount", "total_amount"]


def month_drift(fact: DataFrame, measures: list[str] = DRIFT_MEASURES, limit: float = 1.95) -> DataFrame:
    """Per month and measure, the greatest gap between its distribution and that of the month before.

    This is the two-sample Kolmogorov-Smirnov test. Trips are first counted by value, so what is sorted is the
    number of different values, which cents, hundredths of a mile and seconds of a day bound, not the number of trips.
    """
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(18,6)").alias("value")) for m in measures]))
    counts = computed_once(fact.select("source_month", values).where("value is not null").groupBy("source_month", "measure", "value").agg(F.count("*").alias("n")))
    in_order = Window.partitionBy("measure").orderBy("source_month")
    sizes = counts.groupBy("measure", "source_month").agg(F.sum("n").alias("size"))
    pairs = sizes.select(
        "measure",
        "source_month",
        F.lag("source_month").over(in_order).alias("previous_month"),
        "size",
        F.lag("size").over(in_order).alias("previous_size"),
    ).where("previous_month is not null")
    pairs = bounded_broadcast(computed_once(pairs))
    own = counts.join(pairs, ["measure", "source_month"]).select(*pairs.columns, "value", "n", F.lit(0).alias("before"))
    earlier = counts.withColumnRenamed("source_month", "previous_month").join(pairs, ["measure", "previous_month"])
    both = own.unionByName(earlier.select(*pairs.columns, "value", F.lit(0).alias("n"), F.col("n").alias("before")))
    steps = both.groupBy(*pairs.columns, "value").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    upwards = Window.partitionBy("measure", "source_month").orderBy("value")
    at_most = [F.sum(c).over(upwards) / F.col(size) for c, size in (("n", "size"), ("before", "previous_size"))]
    gaps = steps.select(*pairs.columns, F.abs(at_most[0] - at_most[1]).alias("gap"))
    found = gaps.groupBy(*pairs.columns).agg(F.max("gap").alias("gap"))
    n, m = F.col("size").cast("double"), F.col("previous_size").cast("double")
    drifted = F.col("gap") > limit * F.sqrt((n + m) / (n * m))
    return found.select("source_month", "previous_month", "measure", "gap", drifted.alias("has_drifted"))


def zone_importance(trips: DataFrame, zones: DataFrame, follow: float = 0.85, most_zones: int = 20_000) -> DataFrame:
    """How central each zone is in the network of trips: the stationary shares of one who follows trips at random.

    At each step they take a trip from their zone with probability ``follow``, or else start again in any zone; from
    a zone without departures always the latter. Spark counts the trips between zones. Zone ids of valid trips are
    few, so the shares of all zones are found exactly, as one small system of linear equations, on the driver; more
    than ``most_zones`` zones fail.
    """
    flows = computed_once(trips.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count("*").alias("trips")))
    ends = flows.select(F.explode(F.array("pickup_location_id", "dropoff_location_id")).alias("id")).distinct()
    ids = sorted(r.id for r in ends.limit(most_zones + 1).collect())
    if len(ids) > most_zones:
        raise ValueError(f"more than {most_zones} zones")
    place = {zone: i for i, zone in enumerate(ids)}
    moves = np.zeros((len(ids), len(ids)))
    for start, end, count in flows.toLocalIterator():
        moves[place[end], place[start]] = count
    departures, arrivals = moves.sum(axis=0), moves.sum(axis=1)
    shares = np.where(departures > 0, moves / np.maximum(departures, 1), 1 / max(len(ids), 1))
    importance = np.linalg.solve(np.eye(len(ids)) - follow * shares, np.full(len(ids), (1 - follow) / max(len(ids), 1)))
    rows = [(z, int(d), int(a), float(x)) for z, d, a, x in zip(ids, departures, arrivals, importance)]
    found = trips.sparkSession.createDataFrame(rows, "location_id bigint, departures bigint, arrivals bigint, importance double")
    return found.join(zones.select("location_id", "zone_name"), "location_id", "left").select(
        "location_id", "zone_name", "departures", "arrivals", "importance"
    )


def cheapest_cuts(daily: np.ndarray, least_days: int = 28) -> list[int]:
    """Where to cut a series of daily counts into periods of steady demand; each is ``least_days`` long at least.

    Counts are taken as Poisson within a period, and a cut must improve the fit by more than its price, which is
    higher for series that jump from day to day. Of equally cheap divisions the one with the fewest cuts is taken,
    then the one with the earliest.
    """
    n, mean = len(daily), daily.mean()
    if n < 2 * least_days or mean == 0:
        return []
    price = 3 * math.log(n) * max(1.0, (np.diff(daily) ** 2).mean() / 2 / mean)
    until = np.concatenate([[0], np.cumsum(daily)])
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = -price
    for start in range(n - least_days, -1, -1):
        ends = np.arange(start + least_days, n + 1)
        trips = until[ends] - until[start]
        fit = -2 * trips * np.log(np.maximum(trips, 1) / (ends - start))
        total = fit + price + cost[ends]
        # Sums in another order differ in their last digits; such divisions count as equally cheap.
        near = ends[total <= total.min() + 1e-9 * max(1.0, abs(total.min()))]
        best = min(near, key=lambda end: (cuts[end] + (end < n), end))
        cost[start], cuts[start], following[start] = total[best - start - least_days], cuts[best] + (best < n), best
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def zone_demand_breaks(trips: DataFrame) -> DataFrame:
    """The days on which a pickup zone's daily trips moved to a new level, and the mean trips a day on either side.

    Spark counts trips by zone and day. One task then holds a zone's days, never its trips.
    """
    day = F.to_date("pickup_datetime").alias("day")
    daily = computed_once(trips.groupBy("pickup_location_id", day).agg(F.count("*").alias("trips")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 0

    def breaks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[[(d - first).days for d in rows["day"]]] = rows["trips"]
        cuts = cheapest_cuts(series)
        edges = [0, *cuts, days]
        means = [series[a:b].mean() for a, b in zip(edges, edges[1:])]
        dates = [first + pd.Timedelta(days=c) for c in cuts]
        return pd.DataFrame({"zone": [key[0]] * len(cuts), "date": dates, "before": means[:-1], "after": means[1:]}, dtype=object)

    schema = "zone bigint, date date, before double, after double"
    return daily.groupBy("pickup_location_id").applyInPandas(breaks, schema).toDF(
        "pickup_location_id", "break_date", "trips_per_day_before", "trips_per_day_after"
    )
