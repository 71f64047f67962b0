"""Windows and as-of matches cut into pieces of any size, against plain searches."""

from __future__ import annotations

import math
import random
import statistics

from tagwatch.operators.asof import match_lines_to_stored

READINGS = "reading_id long, trial_id long, time_s double, acc_frontal double, acc_vertical double, acc_lateral double, ms long, stretch int"


def test_matches_for_any_bucket(spark):
    rng = random.Random(5)
    times = [0.0, 1.5, 2.0, 9.0, 9.5, 40.0, 41.0]
    stored = [(rng.choice("ab"), rng.randrange(4), rng.choice(times), rng.randrange(1, 5), i) for i in range(25)]
    stored += [("a", 9, math.nan, 1, 100), ("a", 9, math.inf, 1, 101), ("unread", 1, 0.0, 1, 102), (None, 1, 0.0, 1, 103)]
    lines = [(name, i, rng.choice([-1.0, 0.5, *times]), 3) for name in ("a", "b", "new") for i in range(30)]
    left = spark.createDataFrame(lines, "file_name string, line_no int, time_s double, activity int")
    right = spark.createDataFrame(stored, "file_name string, line_no int, time_s double, activity int, reading_id long")
    expected = []
    for name, line_no, time_s, activity in lines:
        best = max(((r[2], r[1], r[4], r[3]) for r in stored if r[0] == name and r[2] <= time_s), default=None)
        expected.append((name, line_no, time_s, activity, *((best[2], best[0], best[3]) if best else (None, None, None))))
    for seconds in (1, 10, 3600):
        assert sorted(map(tuple, match_lines_to_stored(left, right, seconds).collect())) == sorted(expected)
    assert match_lines_to_stored(left, right.limit(0)).where("stored_reading_id is null").count() == len(lines)
