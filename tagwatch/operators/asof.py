"""Matching rows with the last earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.operators.ranking import last_known


def match_lines_to_stored(lines: DataFrame, stored: DataFrame, seconds_per_bucket: int = 3600) -> DataFrame:
    """Each delivered line with the stored reading of its file that was current at its time.

    ``lines`` has file_name, line_no, time_s and activity; ``stored`` has those and
    reading_id.  That is the stored reading with the largest time_s up to the
    line's; of several, the one with the largest line_no, then reading_id.
    Returns every line once, with stored_reading_id, stored_time_s and
    stored_activity, null without such a reading.  Stored times that are missing
    or NaN match nothing.

    Both sides are put in one order per file, cut into buckets of time, so no
    task holds a whole long file.
    """
    files = lines.select("file_name").distinct()
    stored = stored.where("time_s is not null and not isnan(time_s)").join(files, "file_name", "left_semi")
    # At equal times the stored readings come first, in their own order.
    stored = stored.select("file_name", "time_s", F.lit(0).alias("side"), F.struct("time_s", "line_no", "reading_id", "activity").alias("reading"))
    lines = lines.select("file_name", "time_s", F.lit(1).alias("side"), F.struct("line_no", "activity").alias("line"))
    rows = stored.unionByName(lines, allowMissingColumns=True)
    bucket = F.floor(F.col("time_s") / seconds_per_bucket)
    rows = last_known(rows, ["file_name"], ["time_s", "side", "reading"], bucket, "reading", "current").where("side = 1")
    return rows.select(
        "file_name", "line.line_no", "time_s", "line.activity",
        F.col("current.reading_id").alias("stored_reading_id"),
        F.col("current.time_s").alias("stored_time_s"),
        F.col("current.activity").alias("stored_activity"),
    )
