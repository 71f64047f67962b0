"""Cutting trials where posture or movement changes, from the accelerations alone.

A segment costs the squared distances of its readings from their mean, and every
cut costs a fixed amount; the cheapest segmentation is found by dynamic
programming.  A trial is cut into buckets that are solved independently, and the
segments found are then joined where that is cheaper.

The buckets' own least costs cannot add up to more than the trial's, so they show
how close the joined segments are to the best.  Trials that are not surely close
enough are solved again in larger buckets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.operators.movement import AXES, finite
from tagwatch.operators.ranking import rank_in_buckets
from tagwatch.sources.tables import stored

MEANS = [f"mean_{a}" for a in AXES]
#: A piece of a trial: its first reading, extent, means, squared distances from them, and a bound for its bucket.
_PIECE = "trial_id long, position long, first_reading_id long, start_s double, end_s double, readings long, mean_frontal double, mean_vertical double, mean_lateral double, inner_cost double, least double"


def acceleration_segments(readings: DataFrame, cut_cost: float = 2.0, tolerance: float = 0.01, readings_per_bucket: int = 8192) -> DataFrame:
    """trial_id, segment_no (from 1), first_reading_id, start_s, end_s, readings and mean accelerations.

    Readings are in order of line_no, then reading_id; those with a missing, NaN
    or infinite acceleration are left out.  A trial's segmentation costs at most
    ``tolerance`` more than the cheapest.
    """
    columns = [f"acc_{a}" for a in AXES]
    known = readings.where(finite(*columns)).select("trial_id", "line_no", "reading_id", "time_s", *columns)
    placed = rank_in_buckets(known, ["trial_id"], ["line_no", "reading_id"], F.floor(F.col("line_no") / readings_per_bucket), "position")
    pieces = placed.select(
        "trial_id", "position", F.col("reading_id").alias("first_reading_id"), F.col("time_s").alias("start_s"), F.col("time_s").alias("end_s"),
        F.lit(1).cast("long").alias("readings"), *(F.col(c).alias(m) for c, m in zip(columns, MEANS)), F.lit(0.0).alias("inner_cost"), F.lit(0.0).alias("least"),
    )
    waiting, finished = stored(pieces, "placed_readings"), None
    while True:
        bucket = F.floor(F.col("position") / readings_per_bucket).alias("bucket")
        solved = waiting.groupBy("trial_id", bucket).applyInPandas(_solve(cut_cost), _PIECE)
        joined = stored(solved.groupBy("trial_id").applyInPandas(_solve(cut_cost, tolerance), f"{_PIECE}, segment_no long, close boolean"), "segments")
        close = joined.where("close")
        finished = close if finished is None else finished.unionByName(close)
        others = joined.where("not close").select("trial_id").distinct()
        if others.isEmpty():
            return finished.select("trial_id", "segment_no", "first_reading_id", "start_s", "end_s", "readings", *MEANS)
        waiting, readings_per_bucket = waiting.join(others, "trial_id", "left_semi"), 4 * readings_per_bucket


def _solve(cut_cost: float, tolerance: float | None = None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Join the pieces of a bucket or, given a tolerance, of a whole trial into segments.

    ``least`` of a bucket's first segment is the bucket's cost.  A trial is close
    if its cost is within the tolerance of all its buckets' together.
    """

    def solve(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("position", ignore_index=True)
        counts, means = pieces["readings"].to_numpy(), pieces[MEANS].to_numpy()
        starts, cost = cheapest_cuts(counts, means, pieces["inner_cost"].to_numpy(), cut_cost)
        segments = pieces.loc[starts].reset_index(drop=True)
        segments["end_s"] = pieces["end_s"].to_numpy()[np.append(starts[1:], len(pieces)) - 1]
        segments["readings"] = np.add.reduceat(counts, starts)
        joined = np.add.reduceat(means * counts[:, None], starts) / segments["readings"].to_numpy()[:, None]
        apart = ((means - np.repeat(joined, np.diff(starts, append=len(pieces)), axis=0)) ** 2).sum(axis=1)
        segments[MEANS] = joined
        segments["inner_cost"] = np.add.reduceat(pieces["inner_cost"].to_numpy() + counts * apart, starts)
        if tolerance is None:
            segments["least"] = np.where(np.arange(len(starts)) == 0, cost, 0.0)
        else:
            segments["segment_no"] = np.arange(1, len(starts) + 1)
            segments["close"] = cost <= (1 + tolerance) * pieces["least"].sum() + 1e-9
        return segments.drop(columns="bucket", errors="ignore")

    return solve


def cheapest_cuts(counts: np.ndarray, means: np.ndarray, inner_cost: np.ndarray, cut_cost: float) -> tuple[np.ndarray, float]:
    """First piece of each segment of the cheapest segmentation, and its cost.

    A piece stands for ``counts`` readings with these means and squared distances
    from them.  A beginning that is already dearer than the best solution by more
    than a cut can save is never tried again.
    """
    apart = means - means[0]
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    sums = np.vstack([np.zeros(means.shape[1]), np.cumsum(counts[:, None] * apart, axis=0)])
    squares = np.concatenate([[0], np.cumsum(inner_cost + counts * (apart**2).sum(axis=1))])
    best, begin = np.full(len(total), -cut_cost), np.zeros(len(total), int)
    open_begins = np.zeros(len(total), int)
    n_open = 1
    for end in range(1, len(total)):
        begins = open_begins[:n_open]
        moved = sums[end] - sums[begins]
        costs = best[begins] + squares[end] - squares[begins] - np.einsum("ij,ij->i", moved, moved) / (total[end] - total[begins])
        chosen = costs.argmin()
        best[end], begin[end] = costs[chosen] + cut_cost, begins[chosen]
        begins = begins[costs <= best[end]]
        n_open = len(begins) + 1
        open_begins[: n_open - 1], open_begins[n_open - 1] = begins, end
    starts, end = [], len(total) - 1
    while end:
        end = begin[end]
        starts.append(end)
    return np.array(starts[::-1]), float(best[-1])
