"""Studies over time: how long they escape termination, and how many run at once.

Both count events per day before they add them up in order, so a running sum
sees one row per day and group, however many studies the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_to_termination(studies: DataFrame) -> DataFrame:
    """Per phase and day after the start, the estimated share of curated studies not terminated by then.

    This is the Kaplan-Meier estimate: a study counts as at risk for as long as
    it is known to have run, so one that completed, or still ran when it was
    last verified, tells nothing about later days.  Withdrawn studies never began.
    Days without a termination have no row.
    """
    status = F.col("overall_status")
    last_day = F.when(status.isin("Completed", "Terminated"), F.col("completion_date")).otherwise(F.col("verification_date"))
    lengths = (
        studies.where(~status.eqNullSafe(F.lit("Withdrawn")))
        .select("phase", F.datediff(last_day, "start_date").alias("days"), (status == "Terminated").alias("ended"))
        .where("days >= 0")
    )
    per_day = lengths.groupBy("phase", "days").agg(F.count("*").alias("studies"), F.count_if("ended").alias("terminated"))
    phase = Window.partitionBy("phase")
    at_risk = F.sum("studies").over(phase.orderBy(F.desc("days")))
    ended = per_day.withColumn("at_risk", at_risk).where("terminated > 0")
    surviving = F.product(1 - F.col("terminated") / F.col("at_risk")).over(phase.orderBy("days"))
    return ended.select("phase", "days", "at_risk", "terminated", surviving.alias("surviving_share"))


def trials_running_at_once(studies: DataFrame) -> DataFrame:
    """The most curated studies that run on one day, and the first such day, per lead sponsor and condition.

    A study runs from its start to its completion date, both included.  Instead
    of comparing studies with each other, each adds one on its first day and
    takes one away on the day after its last.
    """
    group = ["lead_sponsor_agency", "condition"]
    dated = studies.where("start_date <= completion_date")
    steps = dated.select(
        *group,
        F.inline(
            F.array(
                F.struct(F.col("start_date").alias("day"), F.lit(1).alias("started"), F.lit(1).alias("step")),
                F.struct(F.date_add("completion_date", 1).alias("day"), F.lit(0).alias("started"), F.lit(-1).alias("step")),
            )
        ),
    )
    per_day = steps.groupBy(*group, "day").agg(F.sum("started").alias("started"), F.sum("step").alias("step"))
    running = F.sum("step").over(Window.partitionBy(*group).orderBy("day"))
    peak = F.max(F.struct("running", (-F.unix_date("day")).alias("early")))
    counted = per_day.withColumn("running", running).groupBy(*group).agg(F.sum("started").alias("studies"), peak.alias("peak"))
    return counted.select(
        *group, "studies", F.col("peak.running").alias("most_at_once"), F.date_from_unix_date(-F.col("peak.early")).alias("first_day")
    )
