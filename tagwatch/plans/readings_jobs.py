"""Jobs over the readings log and the trial catalog: cleaning and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import daily_profiles, episodes, movement, movement_search, overlaps, profiles, segments, smoothing
from tagwatch.plans import common
from tagwatch.session import new_output_dir
from tagwatch.sources import files
from tagwatch.sources import readings as R
from tagwatch.sources.tables import read_table
from tagwatch.schema import FEATURES


def trial_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room, trial number and gender of each catalogued trial, from its file name."""
    return R.trial_metadata(common.trials(spark, tables_dir))


def scan_all_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of both rooms as one table, tagged with room (one row per reading_id)."""
    rr = common.room_readings(spark, tables_dir)
    return rr.select(
        "reading_id", "trial_id", "room", "line_no", *FEATURES, "activity"
    )


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The at-least-once log reduced to one row per reading (first arrival), stored as a table."""
    return common.stored(common.readings(spark, tables_dir), "readings_deduplicated")


def sample_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per room dataset (every stored copy) and distinct readings."""
    sr = read_table(spark, tables_dir, "sensor_readings")
    return profiles.sample_count(sr, R.trial_rooms(common.trials(spark, tables_dir)))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that break the data dictionary, with every rule each breaks."""
    meta = R.trial_metadata(common.trials(spark, tables_dir))
    return profiles.validation_reasons(common.readings(spark, tables_dir), meta)


def repeated_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial: readings that repeat an identical measurement tuple."""
    return profiles.repeated_measurements(common.readings(spark, tables_dir))


def repeated_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times held by two or more readings of one trial."""
    return profiles.repeated_timestamps(common.readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than ten minutes after they were measured."""
    return profiles.late_readings(common.readings(spark, tables_dir), common.trials(spark, tables_dir))


def trial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trial: name metadata, length, duration and readings per activity."""
    tr = common.trials(spark, tables_dir)
    return profiles.trial_summary(common.readings(spark, tables_dir), R.trial_metadata(tr), tr)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled readings per room and activity code, with shares of the room."""
    codes = read_table(spark, tables_dir, "activity_codes")
    return profiles.class_distribution(common.room_readings(spark, tables_dir), codes)


def class_distribution_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples and trials per room, gender and activity."""
    ex = common.examples(spark, tables_dir, extra=["gender"])
    return profiles.class_distribution_by_gender(ex)


def consecutive_repeat_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a reading repeats its predecessor's three accelerations, per room."""
    return profiles.consecutive_repeat_share(common.room_readings(spark, tables_dir))


def exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room readings left out of the examples, counted per room and reason."""
    return R.exclusion_counts(common.room_readings(spark, tables_dir))


def activity_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trial's unbroken runs of one activity, with start, end and the activity before."""
    return episodes.activity_episodes(common.readings(spark, tables_dir))


def publish_trial_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the examples as one headerless CSV file per trial in the new folder ``path``, and read them back.

    Of trials that share a file name, the one uploaded last is published.
    """
    path = path or new_output_dir(spark, "trial_files")
    catalog = common.trials(spark, tables_dir)
    last = catalog.groupBy("file_name").agg(F.max(F.struct("uploaded_at", "trial_id"))["trial_id"].alias("trial_id"))
    published = R.room_readings(common.readings(spark, tables_dir), catalog.join(last, ["trial_id", "file_name"]), ["file_name"])
    files.write_trial_files(R.examples(published), path)
    return files.read_published_files(spark, path)


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread and energy of the accelerations in the five seconds up to each reading."""
    return movement.window_features(common.readings(spark, tables_dir))


def smooth_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's activity in the likeliest steady sequence of its trial."""
    return smoothing.smooth_activities(common.readings(spark, tables_dir))


def overlapping_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trials that ran at the same time with one subject or in one room."""
    return overlaps.overlapping_recordings(overlaps.recording_spans(common.readings(spark, tables_dir), common.trials(spark, tables_dir)))


def find_movement(spark: SparkSession, tables_dir: str, movement: list[tuple[float, float, float]] | None = None, limit: float = 1.5) -> DataFrame:
    """Every place where a wearer moved like the given example, by default sitting up."""
    return movement_search.find_movement(common.readings(spark, tables_dir), movement, limit)


def merge_daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room's months, answered from stored profiles of its days."""
    starts = common.trials(spark, tables_dir).select("trial_id", "started_at")
    days = common.stored(daily_profiles.daily_profiles(common.room_readings(spark, tables_dir).join(starts, "trial_id")), "daily_profiles")
    months = daily_profiles.merge_profiles(days, F.trunc("day", "month"))
    return months.withColumnRenamed("period", "month")


def acceleration_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trial cut where posture or movement changes, whatever its labels say."""
    return segments.acceleration_segments(common.readings(spark, tables_dir))
