"""Removal of lines that repeat across documents.

Only hashes of lines are shuffled, never text.  They are range-partitioned by
hash and document and sorted by hash, document (largest first) and position, so
that one streaming pass sees each line's documents in order: the first keeps
the line, the others lose it.  A line so common that its rows span several
partitions is stitched from two small counts per partition.  The result is a
compressed bitmap of kept lines per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.session import stored
from wirestats.llm.texts import WHITE_SPACE, in_slices

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, keep`` of each document that loses a line.

    Two lines are the same if they are equal without white space at the ends
    and with A-Z as a-z.  A line of at least ``min_chars`` code points found in
    at least ``min_documents`` documents stays only in the one with the largest
    doc_id, there with all its repetitions.  ``keep`` is a zlib-compressed
    bitmap with a 1 for each kept line, read by :func:`keep_lines`.  doc_id is
    unique and not null; a null or empty text is one empty line.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = (documents.where(F.length("text") >= min_chars).select("doc_id", "text")
             .mapInArrow(lambda batches: _hash_lines(batches, min_chars), "hash long, doc_id long, line int"))
    ordered = (lines.repartitionByRange(partitions, "hash", F.desc("doc_id"))
               .sortWithinPartitions("hash", F.desc("doc_id"), "line"))
    found = stored(ordered.mapInArrow(lambda batches: _stream(batches, min_documents), _FOUND), "repeated-lines")
    # At most two rows per partition describe the lines at its ends.
    ends = (found.where("kind = 'end'").groupBy("hash")
            .agg(F.sum("documents").alias("total"), F.max("doc_id").alias("keeper")).where(F.col("total") >= min_documents))
    stitched = (found.where("kind = 'open'").join(F.broadcast(ends), "hash")
                .where(F.col("doc_id") != F.col("keeper")).select("doc_id", "line"))
    dropped = found.where("kind = 'drop'").select("doc_id", "line").unionByName(stitched)
    return (dropped.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
            .mapInArrow(_bitmaps, "doc_id long, keep binary"))


def keep_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with only the kept lines in ``text``; other columns stay.

    A document without a bitmap keeps its text, null or not.
    """
    joined = _with_bitmaps(documents, bitmaps)
    place = documents.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, place):
            texts = [text if keep is None else _kept(text.encode(), keep)[0].decode()
                     for text, keep in zip(batch.column(place).to_pylist(), batch.column(-1).to_pylist())]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return joined.mapInArrow(cut, documents.schema)


def line_digests(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` of every document: its lines
    before dropping, those dropped, and a SHA-256 of the others joined by line feeds."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for text, keep in zip(pc.cast(batch.column(1), pa.large_binary()), batch.column(2).to_pylist()):
                text = text.as_py() or b""
                kept, dropped = (text, 0) if keep is None else _kept(text, keep)
                rows.append((text.count(b"\n") + 1, dropped, sha256(kept).hexdigest()))
            lines, dropped, digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return _with_bitmaps(documents.select("doc_id", "text"), bitmaps).mapInArrow(
        digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


_FOUND = "hash long, doc_id long, line int, documents long, kind string"


def _with_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The bitmaps are the small side: they are hashed, so the texts needn't be sorted."""
    keep = bitmaps.select(F.col("doc_id").alias("_kept_doc"), F.col("keep").alias("_kept_lines")).hint("shuffle_hash")
    return documents.join(keep, F.col("doc_id") == F.col("_kept_doc"), "left").drop("_kept_doc")


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        hashes, ids, places = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for place, line in enumerate(text.as_py().encode().split(b"\n")):
                if len(line) < min_chars:
                    continue
                key = line.strip(WHITE_SPACE)
                # A code point takes one to four bytes.
                if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                    hashes.append(xxhash.xxh3_64_intdigest(key.lower()))
                    ids.append(doc_id)
                    places.append(place)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(ids, pa.int64()), pa.array(places, pa.int32())],
            names=["hash", "doc_id", "line"])


def _stream(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Decide the lines of one sorted partition.

    ``drop`` rows lose their line.  ``end`` rows count the documents of the
    partition's first and last line, which may go on in its neighbours;
    ``open`` rows are places of these lines that only the total decides.
    """
    run_hash = last_doc = keeper = None
    count, first, waiting = 0, True, np.empty((3, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(3)])
        hashes, docs = rows[0], rows[1]
        if run_hash is None:
            run_hash, last_doc, keeper = hashes[0], ~docs[0], docs[0]
        new_hash = np.diff(hashes, prepend=run_hash) != 0
        new_doc = new_hash | (np.diff(docs, prepend=last_doc) != 0)
        begins, run = np.flatnonzero(new_hash), np.cumsum(new_hash)
        # Number the documents within each run of equal hashes; run 0 goes on from the last batch.
        nth = np.cumsum(new_doc)
        nth = nth - np.concatenate([[-count], nth[begins] - 1])[run]
        totals = np.concatenate([[nth[begins[0] - 1] if len(begins) and begins[0] else count if len(begins) else nth[-1]],
                                 nth[np.append(begins[1:], len(nth)) - 1] if len(begins) else []]).astype(np.int64)
        opened = (run == 0) & first
        repeated = ~opened & (nth > 1)
        enough = totals[run] >= min_documents
        yield _found(rows[:, opened], "open")
        yield _found(rows[:, repeated & enough], "drop")
        if totals[0] >= min_documents:
            yield _found(waiting, "drop")
        if totals[0] >= min_documents or len(begins):
            waiting = waiting[:, :0]
        waiting = np.concatenate([waiting, rows[:, repeated & ~enough & (run == run[-1])]], axis=1)
        if len(begins):
            if first:
                yield _found(np.array([[run_hash], [keeper], [0]]), "end", totals[0])
            first, keeper = False, docs[begins[-1]]
        run_hash, last_doc, count = hashes[-1], docs[-1], int(nth[-1])
    if run_hash is not None:
        yield _found(waiting, "open")
        yield _found(np.array([[run_hash], [keeper], [0]]), "end", count)


def _found(rows: np.ndarray, kind: str, documents: int = 0) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[0]), pa.array(rows[1]), pa.array(rows[2].astype(np.int32)),
         pa.array(np.full(rows.shape[1], documents, np.int64)), pa.array([kind] * rows.shape[1], pa.string())],
        names=["hash", "doc_id", "line", "documents", "kind"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits past the last dropped line are left out: those lines are kept."""
    for batch in batches:
        packed = []
        for lines in batch.column(1):
            dropped = lines.values.to_numpy()
            keep = np.ones(-(-(int(dropped.max()) + 1) // 8) * 8, np.uint8)
            keep[dropped] = 0
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "keep"])


def _kept(text: bytes, keep: bytes) -> tuple[bytes, int]:
    lines = text.split(b"\n")
    bits = np.ones(len(lines), bool)
    stored_bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    bits[:len(stored_bits)] = stored_bits
    return b"\n".join(line for line, bit in zip(lines, bits) if bit), len(lines) - int(bits.sum())
