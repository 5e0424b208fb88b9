"""What a trip should cost and how long it should take, learned from valid trips, to find faulty meters.

A fare follows the tariff of its rate code: a flag fall plus a price per mile and per minute. How long a trip
takes follows its distance, on logarithmic scales. Both laws are straight lines, fitted for each rate code by
least absolute deviations, so that the mis-metered trips among the valid ones do not bend them. A meter that
overcharges breaks the first law. One whose distance or clock runs fast charges what its readings say, but
breaks the second.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spreads of the pace law within which a trip is ordinary, and of the fare law, which fares keep to the cent.
PACE_SPREADS = 2.8
FARE_SPREADS = 6.0
#: Fares and log minutes that differ by less are never suspicious, however exact the law is.
LEAST_FARE_GAP = 0.05
LEAST_PACE_GAP = 0.3
#: A median absolute deviation times this is the standard deviation of a normal distribution.
MAD_SCALE = 1.4826


@dataclass(frozen=True)
class Line:
    """A fitted law of one rate code: intercept, slopes, and the spread of ordinary trips around it."""

    weights: tuple[float, ...]
    spread: float

    def at(self, *inputs: Column) -> Column:
        return sum((x * w for x, w in zip(inputs, self.weights[1:])), F.lit(self.weights[0]))


def by_code(code: Column, values: dict[int, Column]) -> Column:
    """The value of the row's rate code; null for codes that have none."""
    chosen = F.lit(None).cast("double")
    for key, value in values.items():
        chosen = F.when(code == key, value).otherwise(chosen)
    return chosen


def least_deviation_line(inputs: np.ndarray, target: np.ndarray, least: float, passes: int = 30) -> Line:
    """The line of least absolute deviation, by least squares in which each row weighs the inverse of its last gap.

    Gaps count as ``least`` at least, which also ends the search once most rows lie that near.
    """
    x = np.column_stack([np.ones(len(target)), inputs])
    w = np.ones(len(target))
    for _ in range(passes):
        weighted = x * w[:, np.newaxis]
        weights = np.linalg.lstsq(weighted.T @ x, weighted.T @ target, rcond=None)[0]
        gaps = np.abs(target - x @ weights)
        w = 1 / np.maximum(gaps, least)
    return Line(tuple(map(float, weights)), MAD_SCALE * float(np.median(gaps)))


@dataclass(frozen=True)
class MeterLaws:
    """The tariff and the usual pace of each rate code."""

    fares: dict[int, Line]
    paces: dict[int, Line]

    def judged(self, trips: DataFrame) -> DataFrame:
        """``trips`` with what was expected of each, and whether its meter is suspect.

        Reads ``rate_code_id``, ``trip_distance_miles``, ``trip_duration_minutes`` and ``fare_amount``, and adds
        ``expected_fare``, ``expected_minutes``, ``anomaly_score`` (1 is the limit of the ordinary), ``is_anomaly`` and
        ``anomaly_reason`` (``fare`` or ``pace``). Without a law, or with a null or zero reading, a law counts as kept.
        """
        code = F.col("rate_code_id")
        miles, minutes, fare = (F.col(c).cast("double") for c in ("trip_distance_miles", "trip_duration_minutes", "fare_amount"))
        log_miles = F.when(miles > 0, F.log(miles))
        log_minutes = F.when(minutes > 0, F.log(minutes))
        priced = by_code(code, {k: line.at(miles, minutes) for k, line in self.fares.items()})
        paced = by_code(code, {k: line.at(log_miles) for k, line in self.paces.items()})
        fare_limit = by_code(code, {k: F.lit(max(FARE_SPREADS * v.spread, LEAST_FARE_GAP)) for k, v in self.fares.items()})
        pace_limit = by_code(code, {k: F.lit(max(PACE_SPREADS * v.spread, LEAST_PACE_GAP)) for k, v in self.paces.items()})
        scored = trips.withColumns(
            {
                "expected_fare": priced,
                "expected_minutes": F.exp(paced),
                "__fare": F.coalesce(F.abs(fare - priced) / fare_limit, F.lit(0.0)),
                "__pace": F.coalesce(F.abs(log_minutes - paced) / pace_limit, F.lit(0.0)),
            }
        )
        score = F.greatest("__fare", "__pace")
        reason = F.when(score > 1, F.when(F.col("__fare") >= F.col("__pace"), "fare").otherwise("pace"))
        return scored.withColumns({"anomaly_score": score, "is_anomaly": score > 1, "anomaly_reason": reason}).drop("__fare", "__pace")


def learned_laws(fact: DataFrame, sample: int = 200_000, least_rows: int = 100) -> MeterLaws:
    """The laws that valid trips follow, for each rate code with at least ``least_rows`` of them in the sample.

    The laws have two or three parameters, so about ``sample`` trips in all, chosen by their id, are enough to fit
    them, and each code's part is a small task. Trips of under a tenth of a mile or half a minute say nothing about
    prices and are left out.
    """
    part = F.lit(int(1_000_000 * min(1.0, sample / max(fact.count(), 1))) or 1)
    miles, minutes = F.col("trip_distance_miles").cast("double"), F.col("trip_duration_minutes").cast("double")
    trips = fact.where((F.pmod(F.xxhash64("trip_id"), F.lit(1_000_000)) < part) & (miles >= 0.1) & (minutes >= 0.5)).select(
        "rate_code_id", miles.alias("miles"), minutes.alias("minutes"), F.col("fare_amount").cast("double").alias("fare")
    )

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < least_rows:
            return pd.DataFrame(columns=["code", "fare", "pace"], dtype=object)
        readings = rows[["miles", "minutes"]].to_numpy()
        fare = least_deviation_line(readings, rows["fare"].to_numpy(), 0.01)
        pace = least_deviation_line(np.log(readings[:, :1]), np.log(readings[:, 1]), 0.01)
        return pd.DataFrame({"code": rows["rate_code_id"].iloc[:1], "fare": [[*fare.weights, fare.spread]], "pace": [[*pace.weights, pace.spread]]})

    found = trips.groupBy("rate_code_id").applyInPandas(fitted, "code long, fare array<double>, pace array<double>").collect()
    return MeterLaws(*[{r["code"]: Line(tuple(r[law][:-1]), r[law][-1]) for r in found} for law in ("fare", "pace")])


def trip_anomalies(fact: DataFrame) -> DataFrame:
    """Every trip of the fact, judged by the laws that most trips of its rate code follow."""
    columns = ["trip_id", "source_month", "rate_code_id", "trip_distance_miles", "trip_duration_minutes", "fare_amount"]
    return learned_laws(fact).judged(fact.select(*columns))


def judged_inspections(fact: DataFrame, inspections: DataFrame, rate_code: int = 1) -> DataFrame:
    """Every inspected trip with what the inspector found and what the laws say from the meter's readings alone.

    ``is_mismetered`` is null while the inspection is open. ``is_flagged`` never reads the inspected fare.
    """
    seconds = F.unix_micros(F.col("dropoff_datetime").cast("timestamp")) - F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    readings = inspections.select(
        "inspection_id",
        F.lit(rate_code).cast("long").alias("rate_code_id"),
        "trip_distance_miles",
        (seconds / 60e6).alias("trip_duration_minutes"),
        "fare_amount",
        (F.round(F.col("fare_amount") * 100) != F.round(F.col("inspected_fare_amount") * 100)).alias("is_mismetered"),
    )
    return learned_laws(fact).judged(readings).select("inspection_id", "is_mismetered", F.col("is_anomaly").alias("is_flagged"))
