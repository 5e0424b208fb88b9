"""Late trips: rows rejected only because they came in a later month's file.

A recovered trip is booked in the month of its pickup. Silver is the one record of what was recovered: such a
trip is the only kind whose month differs from that of its file, so a run that stopped halfway can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.config import DEFAULT_START_MONTH
from tripwright.functions.parsing import year_month_of
from tripwright.operators.dedup import keep_first
from tripwright.plans.silver import first_load_order
from tripwright.plans.staging import quality_label


def file_month() -> Column:
    """The month whose file delivered a row."""
    return F.substring("source_file", 1, 7)


def late_rows(rejected: DataFrame, first_month: str = DEFAULT_START_MONTH) -> DataFrame:
    """Rejected rows whose pickup lies in an earlier month than their file, ``first_month`` at the earliest."""
    month = year_month_of(F.col("pickup_datetime"))
    late = F.col("dq_issue") == "pickup_outside_source_month"
    return rejected.where(late & (month < F.col("source_month")) & (month >= first_month))


def rebooked(late: DataFrame) -> DataFrame:
    """Late rows that break no other rule, in the month of their pickup, one per trip: the first load."""
    judged = late.withColumn("source_month", year_month_of(F.col("pickup_datetime"))).withColumn("dq_issue", quality_label())
    return keep_first(judged.where("dq_issue is null"), ["trip_id"], first_load_order())


def pickup_months(late: DataFrame) -> list[str]:
    """The months in which late rows belong."""
    return sorted(r[0] for r in late.select(year_month_of(F.col("pickup_datetime"))).distinct().collect())


def recovered_trips(silver: DataFrame) -> DataFrame:
    """Silver trips that were recovered, with the month of the file that brought them."""
    return silver.withColumn("file_month", file_month()).where("file_month != source_month")
