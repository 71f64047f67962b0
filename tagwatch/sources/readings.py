"""From the gateway's at-least-once readings log to labelled examples.

The gateway may store a reading several times (re-sends with a later
``received_at`` and identical copies).  ``dedupe_readings`` keeps one row per
``reading_id``: its earliest arrival.  ``trial_metadata`` reads room, trial
number and gender from the trial file name, and ``examples`` keeps the
readings a classifier can learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.functions import names
from tagwatch.schema import ACTIVITIES, DOUBLE_FEATURES, FEATURES, ROOMS, SENSOR_READINGS_SCHEMA

READING_COLUMNS = [f.name for f in SENSOR_READINGS_SCHEMA.fields]


def dedupe_readings(sensor_readings: DataFrame) -> DataFrame:
    """One row per reading_id: the row with the earliest received_at.

    Nearly every reading is stored once, so collapsing copies before the
    shuffle would save little and hold all readings of a task in memory.  The
    rows are dealt out by reading_id first; sorting them there can spill.
    """
    arrivals = Window.partitionBy("reading_id").orderBy(F.col("received_at").asc_nulls_last())
    copies = sensor_readings.select(*READING_COLUMNS).repartition("reading_id")
    return copies.withColumn("_copy", F.row_number().over(arrivals)).where("_copy = 1").select(*READING_COLUMNS)


def trial_metadata(trials: DataFrame) -> DataFrame:
    """Room, trial number and gender of every catalogued trial, from its name.

    The name must match d<digit>p<digits><M|F> exactly (no trimming, case
    sensitive); otherwise room, trial_no and gender are null.
    """
    name = F.col("file_name")
    return trials.select(
        "trial_id",
        "file_name",
        names.name_room(name).alias("room"),
        names.name_trial_no(name).alias("trial_no"),
        names.name_gender(name).alias("gender"),
    )


def trial_rooms(trials: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """trial_id and room of the trials whose name gives room 1 or 2."""
    meta = trial_metadata(trials)
    return meta.where(F.col("room").isin(*ROOMS)).select("trial_id", "room", *(extra or []))


def room_readings(readings: DataFrame, trials: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Readings of trials with room 1 or 2 by name, tagged with that room.

    Readings of unknown trials or of names without a room are left out.  The
    trial side is small per row; Spark broadcasts it when its measured size
    is under the broadcast threshold and otherwise shuffles both sides, with
    adaptive skew handling for a long trial holding many readings.
    """
    return readings.join(trial_rooms(trials, extra), "trial_id", "inner")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def example_condition() -> Column:
    """A labelled reading with all eight features present and not NaN."""
    cond = F.col("activity").isin(*ACTIVITIES) & F.col("antenna_id").isNotNull()
    for f in DOUBLE_FEATURES:
        cond = cond & is_finite(F.col(f))
    return cond


def examples(room_readings_df: DataFrame) -> DataFrame:
    """Readings of rooms 1 and 2 that a classifier can learn from."""
    return room_readings_df.where(F.col("room").isin(1, 2) & example_condition())


# Why a room reading is not an example, in the order the reasons are checked.
EXCLUSION_REASONS = ["missing_label", "bad_label", "missing_feature", "nan_feature"]


def exclusion_reason() -> Column:
    """Why a room reading is not an example (null for examples).

    The first that applies of: missing_label, bad_label, missing_feature,
    nan_feature.
    """
    missing = F.lit(False)
    nan = F.lit(False)
    for f in FEATURES:
        missing = missing | F.col(f).isNull()
    for f in DOUBLE_FEATURES:
        nan = nan | F.coalesce(F.isnan(F.col(f)), F.lit(False))
    return (
        F.when(F.col("activity").isNull(), F.lit("missing_label"))
        .when(~F.col("activity").isin(*ACTIVITIES), F.lit("bad_label"))
        .when(missing, F.lit("missing_feature"))
        .when(nan, F.lit("nan_feature"))
    )


def exclusion_counts(room_readings_df: DataFrame) -> DataFrame:
    """Side output of example selection: readings left out, per room and reason."""
    return (
        room_readings_df.where(F.col("room").isin(1, 2))
        .select("room", exclusion_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("room", "reason")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
