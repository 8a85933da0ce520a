"""Turn raw documents into encoded training data, in stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the other tables.  ``run`` writes every stage's
result as Parquet to the shared folder before the next one reads it, so a lost
executor never sends the work back to the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats.functions.joins import broadcast_if_small
from wirestats.llm import language, leaks, line_dedup, near_copies, pieces
from wirestats.llm.queries import tokenizer_path
from wirestats.session import ship_package, stored
from wirestats.sources.tables import table_path

#: Removed ids up to this many are sent to all tasks, so that texts aren't shuffled.
MAX_IDS = 2_000_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled documents show; texts without letters go."""
    found = language.identify(docs, language.learn(docs))
    return _without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that they share with others; those left without a word go."""
    kept = line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs))
    return kept.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_copies.group_near_copies(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return _without(docs, leaks.find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with the bytes of the text that each covers."""
    return pieces.encode(docs, pieces.load_model(tokenizer_path("piece_bpe_32k.model")))


STAGES = [
    ("language identification", known_language),
    ("line dedup", unrepeated_lines),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of one folder."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    ids = stored(removed.select("doc_id").distinct(), "removed-documents")
    return docs.join(broadcast_if_small(ids, MAX_IDS), "doc_id", "left_anti")
