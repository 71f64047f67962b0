"""The likeliest steady sequence behind jittery activities.

A sequence pays for every reading whose recorded activity it changes and for
every change between neighbours; the cheapest sequence is found by dynamic
programming.  From any reading on, an activity costs at most one change more
than the cheapest one, so what the readings after a place ask of those before
it is one of a few *demands*.  Tables say how a reading turns one demand into the
next and which activity it then takes.  A long trial is cut into buckets of lines:

1. each bucket is summed up as the demand it makes, for every one made on its end;
2. from these follows, trial by trial from its last bucket back, the demand on
   every bucket's end;
3. each bucket then knows with which activity it ends, given the one before it,
   so that one pass forward over each trial's buckets fixes their beginnings;
4. every bucket smooths its own readings.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwatch.schema import ACTIVITIES
from tagwatch.sources.tables import stored

RELABEL, CHANGE = 1, 2

#: What each activity costs beyond the cheapest, from some reading on.  The first demands nothing: a trial's end.
DEMANDS = list(product(range(CHANGE + 1), repeat=len(ACTIVITIES)))
#: No activity, or an unknown one, and the known ones.
RECORDED = (0, *ACTIVITIES)


def _costs(recorded: int, demand: tuple[int, ...]) -> list[int]:
    """What each activity of a reading costs from there on."""
    return [cost + RELABEL * (recorded not in (0, a)) for a, cost in zip(ACTIVITIES, demand)]


def _made(costs: list[int]) -> int:
    """The demand that a reading with these costs makes on the one before."""
    return DEMANDS.index(tuple(min(cost - min(costs), CHANGE) for cost in costs))


def _taken(costs: list[int], before: int) -> int:
    """The cheapest activity of a reading after ``before`` (0: none), of equally cheap ones the smallest."""
    return min(zip(ACTIVITIES, costs), key=lambda c: (c[1] + CHANGE * (before not in (0, c[0])), c[0]))[0]


def _table(values) -> bytes:
    """Small numbers by position, in the form that ``bytes.translate`` takes."""
    return bytes(values).ljust(256, b"\0")


#: By recorded activity, then demand: the demand made on the reading before.
MADE = [_table(_made(_costs(r, d)) for d in DEMANDS) for r in RECORDED]
#: By recorded activity, demand and activity before: the activity taken.
TAKEN = [[_table(_taken(_costs(r, d), before) for before in RECORDED) for d in DEMANDS] for r in RECORDED]


def smooth_activities(readings: DataFrame, lines_per_bucket: int = 4096) -> DataFrame:
    """reading_id, trial_id, activity (as recorded) and smoothed (1 to 4) of every reading.

    Readings are in order of line_no, then reading_id.  Changing a recorded
    activity costs 1, every change between neighbours 2; missing and unknown
    activities cost nothing.  Of equally cheap sequences, the one with the
    smaller activity at the first difference wins.  A trial without any known
    activity has smoothed null.  The size of the buckets changes no result.
    """
    bucket = F.floor(F.col("line_no") / F.lit(lines_per_bucket)).alias("bucket")
    recorded = F.when(F.col("activity").isin(ACTIVITIES), F.col("activity")).otherwise(0).alias("recorded")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "reading_id", "activity", recorded))).alias("readings")
    known = F.max(recorded > 0).alias("known")
    buckets = stored(readings.groupBy("trial_id", bucket).agg(in_order, known), "activity_buckets")
    recorded = F.col("readings.recorded")

    made = buckets.select("trial_id", "bucket", "known", _demands_made(recorded).alias("passed"))
    ends = stored(_along_trials(made, _demands_after, "after"), "bucket_ends")
    buckets = buckets.drop("known").join(ends, ["trial_id", "bucket"])

    lasts = buckets.select("trial_id", "bucket", "known", _last_activities(recorded, "after").alias("passed"))
    begins = _along_trials(lasts, _activities_before, "before").drop("known")
    smoothed = buckets.join(begins, ["trial_id", "bucket"]).withColumn("smoothed", _smooth(recorded, "after", "before"))
    rows = smoothed.select("trial_id", "known", F.explode(F.arrays_zip("readings", "smoothed")).alias("r"))
    return rows.select("r.readings.reading_id", "trial_id", "r.readings.activity", F.when(F.col("known"), F.col("r.smoothed")).alias("smoothed"))


def _along_trials(buckets: DataFrame, follow, name: str) -> DataFrame:
    """trial_id, bucket, what ``follow`` finds for it from the trial's ``passed`` in order, and if the trial has a known activity."""
    in_order = F.array_sort(F.collect_list(F.struct("bucket", "passed"))).alias("buckets")
    trials = buckets.groupBy("trial_id").agg(in_order, F.max("known").alias("known")).withColumn("found", follow("buckets.passed"))
    rows = trials.select("trial_id", "known", F.explode(F.arrays_zip("buckets", "found")).alias("b"))
    return rows.select("trial_id", "b.buckets.bucket", F.col("b.found").alias(name), "known")


@F.pandas_udf(T.BinaryType())
def _demands_made(recorded: pd.Series) -> pd.Series:
    """The demand a bucket makes on the one before, for every demand on its end."""
    out = []
    for activities in recorded:
        made = bytes(range(len(DEMANDS)))
        for activity in reversed(activities.tolist()):
            made = made.translate(MADE[activity])
        out.append(made)
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _demands_after(made: pd.Series) -> pd.Series:
    """The demand on the end of each of a trial's buckets."""
    out = []
    for buckets in made:
        demands = [0]
        for bucket in reversed(buckets[1:]):
            demands.append(bucket[demands[-1]])
        out.append(demands[::-1])
    return pd.Series(out, dtype=object)


def _with_demands(activities: np.ndarray, after: int) -> list[bytes]:
    """Per reading: the activity it takes, by the one before."""
    out = []
    for activity in reversed(activities.tolist()):
        out.append(TAKEN[activity][after])
        after = MADE[activity][after]
    return out[::-1]


@F.pandas_udf(T.BinaryType())
def _last_activities(recorded: pd.Series, after: pd.Series) -> pd.Series:
    """The activity at a bucket's end, for each one before it: none, then 1 to 4."""
    out = []
    for activities, demand in zip(recorded, after):
        last = bytes(RECORDED)
        for taken in _with_demands(activities, demand):
            last = last.translate(taken)
        out.append(last)
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _activities_before(lasts: pd.Series) -> pd.Series:
    """The activity before each of a trial's buckets."""
    out = []
    for buckets in lasts:
        before = [0]
        for bucket in buckets[:-1]:
            before.append(bucket[before[-1]])
        out.append(before)
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _smooth(recorded: pd.Series, after: pd.Series, before: pd.Series) -> pd.Series:
    out = []
    for activities, demand, activity in zip(recorded, after, before):
        smoothed = []
        for taken in _with_demands(activities, demand):
            activity = taken[activity]
            smoothed.append(activity)
        out.append(np.array(smoothed, dtype=np.int32))
    return pd.Series(out, dtype=object)
