"""The operators applied to whole tables of one folder.

Each function takes the session and a folder that holds ``documents.parquet``,
``embeddings.parquet`` and so on, and returns one result row per item.  Models
of public tokenizers are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats.llm import language, leaks, line_dedup, near_copies, nearest, personal_data, pieces, quality, shards, whitening
from wirestats.session import scratch_dir, ship_package
from wirestats.sources.tables import table_path

SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents of
    which a third, marked ``held_out``, is kept apart to measure accuracy."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    learned = language.learn(documents.where(~held_out).select("doc_id", "text", "lang"))
    return (language.identify(documents, learned)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_copies.group_near_copies(_table(spark, tables_dir, "documents"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, whole or edited, and where."""
    return leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th embedding."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    documents = _table(spark, tables_dir, "documents")
    return personal_data.find(documents, personal_data.learn(documents))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document encoded to pieces and decoded again."""
    model = pieces.load_model(tokenizer_path("piece_bpe_32k.model"))
    return pieces.round_trip_digests(_table(spark, tables_dir, "documents"), model)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    records = shards.into_slots(_table(spark, tables_dir, "documents"))
    assigned = shards.save_map(shards.slot_map(shards.slot_loads(records), SHARDS), scratch_dir(spark, "slot-map"), 1)
    return shards.place_records(records, assigned).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def repeated_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after removing those that repeat across documents."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.line_digests(documents, line_dedup.keep_bitmaps(documents))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good the text of every document is, learned from labelled documents
    of which a third, marked ``held_out``, is kept apart to measure accuracy."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality.score(documents, quality.learn(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four uncorrelated components that hold most variance."""
    vectors = whitening.rounded(_table(spark, tables_dir, "embeddings"))
    distinct = whitening.distinct_vectors(vectors)
    learned = whitening.fit(distinct, components=4)
    error = whitening.identity_error(distinct, learned) if learned else None
    shares = F.array(*[F.lit(float(share)) for share in (learned.shares if learned else [])]).cast("array<double>")
    return (whitening.whiten(vectors, learned).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(learned.count if learned else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, "place").alias("explained"), F.lit(error).cast("double").alias("identity_error")))
