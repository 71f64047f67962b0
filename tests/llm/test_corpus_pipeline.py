from __future__ import annotations

import zlib

import corpus_pipeline


def test_packed_sequences_hold_token_ids(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(50)
    packed = corpus_pipeline.pack(spark, docs, small_dir).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
