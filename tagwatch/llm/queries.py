"""Jobs over stored tables: each reads whole tables of a folder and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import centroid_clustering, decontamination, exact_duplicates, importance_sampling, lexical_search, near_duplicates, sequence_filling, source_mixing, token_matrices, toxicity, web_archive
from tagwatch.session import new_output_dir
from tagwatch.sources.tables import read_table


def held_out() -> Column:
    """The fifth of documents, by checksum of doc_id, whose labels test the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and where it offends, learnt from the labels of four documents in five."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "offending")


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document of equal text that stays."""
    return exact_duplicates.find_repeats(read_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in random order."""
    return source_mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to web archives, read these back and report each page's capture."""
    path = new_output_dir(spark, "archives")
    web_archive.write_archives(read_table(spark, tables_dir, "pages"), path)
    return web_archive.read_captures(spark, path).select(
        "page_id",
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("refers_to_page").alias("refers_to"),
        F.col("response.uri").alias("uri"),
    )


def pack_token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of packed token matrices."""
    return token_matrices.pack_matrices(read_table(spark, tables_dir, "documents"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.link_documents(read_table(spark, tables_dir, "documents"), words=3, min_percent=90)


def fill_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return sequence_filling.fill_sequences(read_table(spark, tables_dir, "documents"))


def resample_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of the documents that resembles those labelled as good, as large as their share of the labels."""
    labels = read_table(spark, tables_dir, "labels").where("quality is not null")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    good = labels.where("quality = 1").select("doc_id")
    return importance_sampling.resample(read_table(spark, tables_dir, "documents"), good, share if share is not None else 1.0)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole embedding, with a digest of the cluster's centroid."""
    found = centroid_clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of it repeats benchmark items, and which."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_distinct("passages.item_id")
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items.cast("array<string>"))), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
