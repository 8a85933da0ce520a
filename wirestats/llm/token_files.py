"""Token counts of the documents in flat token files.

A token file is nothing but ids of a fixed width, one document after another,
each ended by a separator id; no index says where documents lie.  Files are cut
into blocks that tasks read on their own, numpy finds the separators of each block, and running sums over
the blocks of a file give the documents that cross block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes per block; a multiple of every width.
BLOCK_BYTES = 1 << 20
#: Bytes that a task reads, block by block.
TASK_BYTES = 64 << 20


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, begin, n_tokens`` of every document in the files at ``path``.

    Ids are little-endian unsigned integers of ``width`` bytes.  ``document``
    counts from 0 in each file and ``begin`` is the index of its first token;
    the separator isn't counted.  Tokens after a file's last separator are a
    document without an end.  An empty file has no documents; bytes that don't
    fill an id at the end of a file raise an error.

    Files may be of any size where tasks can open them: on mounted file systems
    and in stores that pyarrow reaches.  In other stores only Spark can read
    them, and it reads each as a whole: up to 2 GiB, and what a task may hold.
    Only the places of separators are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(F.raise_error(F.concat(F.lit("cut id at the end of "), "path")))
    numbers = F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes).cast("int"))
    if _tasks_open(files):
        total = files.agg(F.sum("length")).first()[0]
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))
        blocks = (files.select(F.col("path").alias("file"), whole.alias("length"), F.explode(numbers).alias("block"))
                  .repartition(tasks))
    else:
        cut = F.transform(numbers, lambda k: F.substring("content", k * block_bytes + 1, F.lit(block_bytes)))
        blocks = (files.withColumn("length", whole)
                  .select(F.col("path").alias("file"), "length", F.posexplode(cut).alias("block", "content")))
    found = blocks.mapInArrow(lambda batches: _separators(batches, separator, width, block_bytes),
                              "file string, block int, ends array<long>")
    # The last separator before a block is where its first document began.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (found.withColumn("last", F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(before))
                .withColumn("earlier", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))))
    begin = F.when(F.col("nth") == 0, F.coalesce(F.col("last") + 1, F.lit(0))).otherwise(F.get("ends", F.col("nth") - 1) + 1)
    return (stitched.select("file", "ends", "last", "earlier", F.posexplode("ends").alias("nth", "end"))
            .select("file", (F.col("earlier") + F.col("nth")).alias("document"), begin.alias("begin"), "end")
            .select("file", "document", "begin", (F.col("end") - F.col("begin")).alias("n_tokens")))


def _tasks_open(files: DataFrame) -> bool:
    """Whether a task can open the first of ``files`` without Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_opens(path) for path in batch.column(0).to_pylist()], pa.bool_())], names=["opens"])

    first = files.select("path").limit(1).mapInArrow(run, "opens boolean").first()
    return first is not None and first.opens


def _opens(path: str) -> bool:
    try:
        with _file(path):
            return True
    except (OSError, pa.ArrowException):
        return False


def _file(path: str) -> pa.NativeFile:
    store, inner = _store(path)
    return store.open_input_file(inner)


@lru_cache(1)
def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _separators(batches: Iterator[pa.RecordBatch], separator: int, width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Where documents end in each block, which is read from its file unless its content is given."""
    for batch in batches:
        given = batch.column(3) if batch.num_columns > 3 else None
        for row, (path, length, block) in enumerate(zip(*(column.to_pylist() for column in batch.columns[:3]))):
            first, size = block * block_bytes, min(block_bytes, length - block * block_bytes)
            if given is None:
                with _file(path) as file:
                    content = file.read_at(size, first)
            else:
                content = given[row].as_buffer()
            if len(content) != size:
                raise EOFError(f"{path} ends before byte {first + size}")
            ids = np.frombuffer(content, f"<u{width}")
            found = np.flatnonzero(ids == separator) + first // width
            if first + size == length and ids[-1] != separator:
                found = np.append(found, length // width)  # the file's end also ends a document
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([block], pa.int32()), pa.array([found], pa.list_(pa.int64()))],
                names=["file", "block", "ends"])
