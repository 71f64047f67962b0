"""Each document beside the one that follows it in order of doc_id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.storage import sized

#: Rows of a part; only each part's first doc_id reaches the driver.
ROWS = 10_000


def with_next(docs: DataFrame, rows: int = ROWS) -> DataFrame:
    """Every document's doc_id, text and next_text, that of the following document.

    After the last document comes the first.  Rows of equal doc_id follow each
    other by text; those without one come first.  A null text is empty.  Other
    columns are ignored.

    Documents are cut into parts of neighbouring doc_ids, which are shuffled
    once; each part also gets the first document of the next.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63))).alias("key")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key)
    keys = docs.select("key")
    parts = keys.count() // rows + 1
    ranges = keys.repartitionByRange(parts, "key").select("key", F.spark_partition_id().alias("part"))
    firsts = np.array(sorted(row["first"] for row in ranges.groupBy("part").agg(F.min("key").alias("first")).collect()), np.int64)

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, key.to_numpy(), side="right") - 1)

    before = [(int(first), (i - 1) % len(firsts)) for i, first in enumerate(firsts)]
    before = sized(docs.sparkSession.createDataFrame(before, "key long, part int"), "first-documents")
    following = docs.join(before, "key").withColumn("own", F.lit(False))
    every = docs.withColumn("part", part_of("key")).withColumn("own", F.lit(True)).unionByName(following)
    in_order = Window.partitionBy("part").orderBy(F.desc("own"), "key", "text")
    return every.withColumn("next_text", F.lead("text").over(in_order)).where("own").select("doc_id", "text", "next_text")
