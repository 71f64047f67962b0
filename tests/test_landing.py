"""Landing lines: the validity rule on lines built here, the latest-delivery
choice, and a round trip through real files in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tagwatch.plans import landing_jobs
from tagwatch.schema import READING_LINES_SCHEMA

GOOD = "0,0.50401,1.08886,-0.45556,1,-52,5.0654,920.75,4"

# Made-up lines covering every rejection reason and the accepted variants.
CASES = [
    (GOOD, None),
    (GOOD + "\r", None),
    (GOOD + "\r\r", "not_number"),
    (GOOD.replace(",920.75", "\r,920.75"), "not_number"),
    ("1.5, 0.1 , 8.2e-05,-0.4,2,-52.5,5.0,920.75,3", None),
    ("2.0,1,1,1,2.0,-50,1,921.25,1.0", None),
    ("", "blank"),
    ("   \r", "blank"),
    ("0,1,2,3,4,5,6,7", "field_count"),
    ("0,1,2,3,4,5,6,7,8,9", "field_count"),
    ("time,acc_frontal,acc_vertical,acc_lateral,antenna,rssi,phase,freq,label", "not_number"),
    ("0,,1,1,1,1,1,1,1", "not_number"),
    ("0,NaN,1,1,1,1,1,1,1", "not_number"),
    ("0,Infinity,1,1,1,1,1,1,1", "not_number"),
    ("0,1,1,1,1,1,1,1,0", "bad_value"),
    ("0,1,1,1,1,1,1,1,5", "bad_value"),
    ("0,1,1,1,1.5,1,1,1,2", "bad_value"),
    ("0,1,1,1,1,1,1,1,2.5", "bad_value"),
    ("zyé;\t;:7z/€fzh4 ~cü1ödxp6#\\sufo", "field_count"),
    ("0\t,1,1,1,1,1,1,1,1", "not_number"),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, READING_LINES_SCHEMA)


@pytest.mark.parametrize("name, line, rows", [
    ("d1p01M", "no numbers", []),
    ("xF", GOOD, [("xF", None, None)]),
    ("d1p" + "9" * 20 + "F", GOOD, [("d1p" + "9" * 20 + "F", 1, None)]),
])
def test_ingest_of_odd_deliveries(spark, tmp_path, name, line, rows):
    _lines(spark, [(name, dt.datetime(2026, 1, 1), 1, line)]).write.parquet(str(tmp_path / "reading_lines.parquet"))
    found = landing_jobs.ingest_trial_files(spark, str(tmp_path))
    assert dict(found.dtypes)["room"] == "int"
    assert [(r["file_name"], r["room"], r["trial_no"]) for r in found.collect()] == rows


def test_merging_again_leaves_the_store_unchanged(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "readings")
    first = landing_jobs.upsert_readings(spark, small_dir, store)
    # A made-up folder left behind by a merge that failed.
    os.mkdir(f"{store}/snapshot=1")
    again = landing_jobs.upsert_readings(spark, small_dir, store)
    assert again.inputFiles()[0] != first.inputFiles()[0]
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
