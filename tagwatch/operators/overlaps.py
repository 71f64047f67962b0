"""Recordings that ran at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.operators.movement import finite
from tagwatch.operators.profiles import event_time
from tagwatch.sources.readings import trial_metadata

SHORTEST_BIN_S = 3600
#: Bins double in width from one hour to more than a thousand years.
BIN_SIZES = 25


def recording_spans(readings: DataFrame, trials: DataFrame) -> DataFrame:
    """trial_id, subject_id, room, start and end (first and last event time) of every recorded trial.

    Each task first reduces its readings to one row per trial.  Readings without
    a finite time are ignored.
    """
    ends = readings.where(finite("time_s")).groupBy("trial_id").agg(F.min("time_s").alias("first_s"), F.max("time_s").alias("last_s"))
    rooms = trial_metadata(trials).select("trial_id", "room")
    spans = ends.join(trials.select("trial_id", "subject_id", "started_at"), "trial_id").join(rooms, "trial_id")
    return spans.select("trial_id", "subject_id", "room", event_time("started_at", "first_s").alias("start"), event_time("started_at", "last_s").alias("end"))


def overlapping_recordings(spans: DataFrame) -> DataFrame:
    """Pairs of recordings that share an instant and a subject or a room.

    Returns trial_a (the smaller), trial_b, same_subject, same_room, overlap_start
    and overlap_end, each pair once.  A missing subject or room equals nothing.

    Two recordings overlap if the later one starts within the other.  Recordings
    are filed under bins of time about as wide as they are long, at most two
    each; a start is looked up in the one bin of every width that contains it.
    """
    key = F.explode(F.array(F.struct(F.lit("room").alias("kind"), F.col("room").cast("long").alias("value")), F.struct(F.lit("subject").alias("kind"), F.col("subject_id").alias("value")))).alias("key")
    spans = spans.select("trial_id", "subject_id", "room", "start", "end", key).where("key.value is not null")
    start_s, end_s = (F.unix_micros(F.col(t).cast("timestamp")) / 1_000_000 for t in ("start", "end"))
    hours = F.greatest((end_s - start_s) / SHORTEST_BIN_S, F.lit(1.0))
    size = F.ceil(F.log2(hours)).cast("int")
    width = F.lit(SHORTEST_BIN_S) * F.pow(F.lit(2.0), F.col("size"))
    filed = spans.withColumn("size", size).withColumn("bin", F.explode(F.sequence(F.floor(start_s / width), F.floor(end_s / width))))
    starts = spans.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(BIN_SIZES)))).withColumn("bin", F.floor(start_s / width))

    a, b = filed.alias("a"), starts.alias("b")
    pairs = a.join(b, ["key", "size", "bin"]).where(
        (F.struct("a.start", "a.trial_id") < F.struct("b.start", "b.trial_id")) & (F.col("b.start") <= F.col("a.end"))
    )
    same_subject, same_room = (F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(False)) for c in ("subject_id", "room"))
    return pairs.where((F.col("key.kind") == "room") | ~same_room).select(
        F.least("a.trial_id", "b.trial_id").alias("trial_a"),
        F.greatest("a.trial_id", "b.trial_id").alias("trial_b"),
        same_subject.alias("same_subject"),
        same_room.alias("same_room"),
        F.col("b.start").alias("overlap_start"),
        F.least("a.end", "b.end").alias("overlap_end"),
    )
