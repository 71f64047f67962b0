"""Episodes: unbroken runs of readings with the same activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_episodes(readings: DataFrame, lines_per_bucket: int = 4096) -> DataFrame:
    """Episodes of each trial's labelled readings, in order of line_no, then reading_id.

    Returns trial_id, episode_no (from 1), activity, previous_activity (of the
    trial's episode before), readings, start_s and end_s (times of the first and
    last reading).  Unlabelled readings neither end nor split an episode.

    A long trial is cut into buckets of lines.  Runs are found inside each
    bucket; one summary row per bucket then says whether its first run goes on
    from the bucket before and how many episodes began earlier.
    """
    bucket = F.floor(F.col("line_no") / F.lit(lines_per_bucket)).alias("bucket")
    rows = readings.where(F.col("activity").isNotNull()).select("trial_id", bucket, "line_no", "reading_id", "time_s", "activity")
    in_order = Window.partitionBy("trial_id", "bucket").orderBy("line_no", "reading_id")
    rows = rows.withColumn("before", F.lag("activity").over(in_order))
    begins = F.when(F.col("activity").eqNullSafe(F.col("before")), 0).otherwise(1)
    rows = rows.withColumn("run", F.sum(begins).over(in_order))
    place = F.struct("line_no", "reading_id")
    runs = rows.groupBy("trial_id", "bucket", "run").agg(
        F.first("activity").alias("activity"),
        F.min_by("before", place).alias("before"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("time_s", place).alias("start_s"),
        F.max_by("time_s", place).alias("end_s"),
    )

    buckets = runs.groupBy("trial_id", "bucket").agg(
        F.max("run").alias("runs"), F.min_by("activity", "run").alias("first"), F.max_by("activity", "run").alias("last")
    )
    by_bucket = Window.partitionBy("trial_id").orderBy("bucket")
    buckets = buckets.withColumn("carried", F.lag("last").over(by_bucket))
    begun = F.col("runs") - F.when(F.col("first") == F.col("carried"), 1).otherwise(0)
    buckets = buckets.select("trial_id", "bucket", "carried", (F.sum(begun).over(by_bucket) - F.col("runs")).alias("earlier"))

    pieces = runs.join(buckets, ["trial_id", "bucket"]).withColumn("episode_no", F.col("earlier") + F.col("run"))
    pieces = pieces.withColumn("before", F.when(F.col("run") == 1, F.col("carried")).otherwise(F.col("before")))
    return pieces.groupBy("trial_id", "episode_no").agg(
        F.first("activity").alias("activity"),
        F.min_by("before", "bucket").alias("previous_activity"),
        F.sum("readings").alias("readings"),
        F.min_by("start_s", "bucket").alias("start_s"),
        F.max_by("end_s", "bucket").alias("end_s"),
    )
