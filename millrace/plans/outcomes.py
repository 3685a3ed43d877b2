"""What came of failures: whether someone followed them up, whether the correction held,
and how soon a machine failed again.

Rows are first reduced to one per day of a part or machine, so a window never holds more
rows than there are days, however many failures one supplier or machine has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..enums import OPEN_STATUSES
from ..functions import mean_half_up
from .questions import FAILURE_TYPES, linked

SERVICE_TYPE = "Preventive"


def failure_followup(inspections: DataFrame, ncrs: DataFrame) -> DataFrame:
    """Every failed inspection with the number of NCRs linked to it, of those still open,
    and when the first was opened."""
    raised = ncrs.where("linked_inspection_id IS NOT NULL").groupBy(F.col("linked_inspection_id").alias("of")).agg(
        F.count("*").alias("ncrs"), F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open_ncrs"), F.min("opened_at").alias("first_opened_at"))
    none = F.lit(0).cast("long")
    return inspections.where("result = 'FAIL'").join(raised, F.col("inspection_id") == F.col("of"), "left").select(
        "inspection_id", "site", "supplier", "inspection_date",
        F.coalesce("ncrs", none).alias("ncrs"), F.coalesce("open_ncrs", none).alias("open_ncrs"), "first_opened_at")


def ncr_recurrence(ncrs: DataFrame, inspections: DataFrame) -> DataFrame:
    """Every closed NCR that names a supplier and part, with the next failed inspection of
    that part after the closing day, the days until then, and how many failures followed.

    The NCR's own inspection never counts. So each day keeps its two least inspection ids,
    and the day after it is known too: one of those is the next failure in any case.
    """
    part = ["supplier", "part_number"]
    known = F.col("supplier").isNotNull() & F.col("part_number").isNotNull()
    fails = inspections.where((F.col("result") == "FAIL") & known)
    place = F.row_number().over(Window.partitionBy(*part, "inspection_date").orderBy("inspection_id"))
    days = fails.withColumn("place", place).groupBy(*part, F.col("inspection_date").alias("day")).agg(
        F.count("*").alias("failures"), F.min("inspection_id").alias("first"),
        F.min(F.when(F.col("place") == 2, F.col("inspection_id"))).alias("second"))
    closed = ncrs.where((F.col("status") == "CLOSED") & F.col("closed_at").isNotNull() & known).select(
        "ncr_id", *part, F.to_date("closed_at").alias("day"), "linked_inspection_id")

    later = Window.partitionBy(*part).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    failed = F.col("failures") > 0
    after = (
        days.unionByName(closed.select(*part, "day").distinct(), allowMissingColumns=True)
        .groupBy(*part, "day").agg(F.sum("failures").alias("failures"), F.max("first").alias("first"), F.max("second").alias("second"))
        .withColumns({"recurrences": F.sum("failures").over(later), "next": F.last(F.when(failed, F.struct("day", "first", "second")), True).over(later)})
        .withColumn("then", F.last(F.when(failed, F.struct("next.day", "next.first")), True).over(later))
        .select(*part, "day", "recurrences", "next", "then")
    )
    own = fails.select(F.col("inspection_id").alias("own"), *[F.col(c).alias(f"own_{c}") for c in part], F.col("inspection_date").alias("own_day"))
    found = closed.join(after, [*part, "day"]).join(
        own, (linked(F.col("linked_inspection_id"), F.col("ncr_id")) == F.col("own"))
        & (F.col("supplier") == F.col("own_supplier")) & (F.col("part_number") == F.col("own_part_number")) & (F.col("own_day") > F.col("day")), "left")
    hit = (
        F.when(F.col("own").isNull() | (F.col("own") != F.col("next.first")), F.struct("next.day", F.col("next.first").alias("id")))
        .when(F.col("next.second").isNotNull(), F.struct("next.day", F.col("next.second").alias("id")))
        .otherwise(F.struct("then.day", F.col("then.first").alias("id")))
    )
    return found.withColumn("hit", hit).select(
        "ncr_id", F.col("hit.id").alias("next_failure_id"), F.col("hit.day").alias("next_failure_date"),
        F.date_diff("hit.day", "day").cast("long").alias("days_held"),
        (F.coalesce("recurrences", F.lit(0)) - F.col("own").isNotNull().cast("long")).alias("recurrences"))


def machine_reliability(maintenance: DataFrame) -> DataFrame:
    """Every machine that failed: its failures, the mean and longest time between them in
    days, their mean downtime, and how many days the last service lay back on average."""
    machine = ["site", "machine_id"]
    failed = F.col("event_type").isin(*FAILURE_TYPES)
    downtime = F.when(failed, F.col("downtime_hours"))
    earlier = Window.partitionBy(*machine).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        maintenance.where(failed | (F.col("event_type") == SERVICE_TYPE)).groupBy(*machine, F.col("event_date").alias("day"))
        .agg(F.count_if(failed).alias("failures"), F.count_if(~failed).alias("services"), F.sum(downtime).alias("downtime"), F.count(downtime).alias("timed"))
        .withColumns({
            "last_failure": F.max(F.when(F.col("failures") > 0, F.col("day"))).over(earlier),
            "last_service": F.max(F.when(F.col("services") > 0, F.col("day"))).over(earlier)})
        .where("failures > 0")
    )
    found = days.groupBy(*machine).agg(
        F.sum("failures").alias("failures"), F.date_diff(F.max("day"), F.min("day")).alias("span"),
        F.max(F.date_diff("day", "last_failure")).alias("gap"), F.sum("downtime").alias("downtime"), F.sum("timed").alias("timed"),
        F.sum(F.col("failures") * F.date_diff("day", "last_service")).alias("age"),
        F.sum(F.when(F.col("last_service").isNotNull(), F.col("failures"))).alias("aged"))
    return found.select(
        *machine, "failures", mean_half_up(F.col("span"), F.col("failures") - 1).alias("mean_days_between"),
        F.when(F.col("failures") > 1, F.coalesce("gap", F.lit(0))).cast("long").alias("longest_gap_days"),
        mean_half_up(F.col("downtime"), F.col("timed")).alias("mean_downtime_hours"),
        mean_half_up(F.col("age"), F.col("aged")).alias("mean_service_age"))
