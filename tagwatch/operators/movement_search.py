"""Finding every place where a wearer moved like a given example."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.operators.movement import AXES, finite
from tagwatch.operators.ranking import rank_in_buckets

#: Sitting up from lying: frontal, vertical and lateral acceleration of each reading.
SITTING_UP = [(0.1, 0.2, 0.0)] * 10 + [(0.6, 0.8, 0.0)] * 10
_COLUMNS = "trial_id long, first_reading_id long, start_s double, end_s double, distance double"


def find_movement(readings: DataFrame, movement: list[tuple[float, float, float]] | None = None, limit: float = 1.5,
                  readings_per_bucket: int = 4096) -> DataFrame:
    """Places at most ``limit`` away from the movement that no better place overlaps.

    A place is a run of neighbouring readings of a trial, in order of line_no,
    then reading_id, as long as the movement.  Its distance is the Euclidean one
    over all accelerations, to 6 decimals.  Of two places that share a reading,
    the one with the smaller distance is better, of equal ones the earlier.
    Readings with a missing, NaN or infinite acceleration are left out.  Returns
    trial_id, first_reading_id, start_s, end_s, distance.

    Trials are cut into buckets of readings, which overlap by as much as places
    around their borders need.
    """
    target = np.array(movement or SITTING_UP, float)
    length = len(target)
    columns = [f"acc_{a}" for a in AXES]
    known = readings.where(finite(*columns)).select("trial_id", "line_no", "reading_id", "time_s", *columns)
    placed = rank_in_buckets(known, ["trial_id"], ["line_no", "reading_id"], F.floor(F.col("line_no") / readings_per_bucket), "position")

    # Places of a bucket meet better ones that begin up to length - 1 readings before or after them.
    first, last = (F.floor((F.col("position") + shift) / readings_per_bucket) for shift in (-2 * (length - 1), length - 1))
    placed = placed.withColumn("bucket", F.explode(F.sequence(first, last)))

    def search(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("position", ignore_index=True)
        distance = distances(bucket[columns].to_numpy(), target, limit)
        own = bucket["position"].to_numpy()[: len(distance)] // readings_per_bucket == bucket["bucket"].iloc[0]
        at = np.flatnonzero(unbeaten(distance, length) & own)
        times = bucket["time_s"].to_numpy()
        return pd.DataFrame({
            "trial_id": bucket["trial_id"].iloc[0], "first_reading_id": bucket["reading_id"].to_numpy()[at],
            "start_s": times[at], "end_s": times[at + length - 1], "distance": distance[at],
        })

    return placed.groupBy("trial_id", "bucket").applyInPandas(search, _COLUMNS)


def distances(values: np.ndarray, target: np.ndarray, limit: float) -> np.ndarray:
    """Distance of the place at every reading, infinite beyond ``limit``.

    A place is at least as far away as its mean is, times the root of its
    length; only places that this does not rule out are compared in full.
    """
    length = len(target)
    if len(values) < length:
        return np.zeros(0)
    out = np.full(len(values) - length + 1, np.inf)
    sums = np.cumsum(np.vstack([np.zeros(values.shape[1]), values]), axis=0)
    means = (sums[length:] - sums[:-length]) / length
    least = np.sqrt(length * ((means - target.mean(axis=0)) ** 2).sum(axis=1))
    # Running sums of large values are only so exact.
    slack = 1e-6 + 1e-9 * np.abs(values).sum()
    at = np.flatnonzero(least <= limit + slack)
    places = values[at[:, None] + np.arange(length)]
    out[at] = np.round(np.sqrt(((places - target) ** 2).sum(axis=(1, 2))), 6)
    out[out > limit] = np.inf
    return out


def unbeaten(distance: np.ndarray, length: int) -> np.ndarray:
    """Which places are finite and better than all others that begin less than ``length`` readings away."""
    found = np.isfinite(distance)
    padded = np.concatenate([np.full(length - 1, np.inf), distance, np.full(length - 1, np.inf)])
    at = np.flatnonzero(found)
    for shift in range(1, length):
        found[at] &= (padded[at + length - 1 - shift] > distance[at]) & (padded[at + length - 1 + shift] >= distance[at])
    return found
