"""Groups of documents whose sets of word shingles are nearly equal.

An exact set-similarity join.  Shingles are put in one global order, rare ones
first, and two similar documents must meet within a short prefix of it.  Rare
shingles are indexed one by one.  Frequent ones would bring together everything
that shares a common passage, so the prefix is extended and pairs of them are
indexed.  Candidates are verified on their whole sets.

Equal sets count once, and documents are first linked to one central document
of each index entry; only pairs that this leaves in different groups are then
compared, so a large group of copies never becomes all its pairs.  How both
documents of such a pair differ from the centre bounds what they share, which
rules out nearly all pairs of a large group and a document just outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestats.functions.joins import broadcast_if_small
from wirestats.llm.components import components
from wirestats.llm.texts import SPACED, in_slices, mix, ngram_hashes, slices, text_bytes
from wirestats.session import stored

SHINGLE_WORDS = 5
#: A shingle in this many documents is frequent.
FREQUENT = 32
#: All tasks get the frequent shingles.  If there are more, the least frequent
#: of them are indexed like rare ones: the result is the same, with more candidates.
MAX_FREQUENT = 4_000_000
#: Frequent shingles are paired within this many classes.
CLASSES = 32
#: Sets of up to PAIRED_TO shingles index single frequent shingles, those from
#: PAIRED_FROM pairs; similar sets always have one way in common.
PAIRED_FROM, PAIRED_TO = 51, 64
#: Bits that say by which shingles a document and its centre differ; a multiple of 64.
EDIT_BITS = 512
SLICE_BYTES = 1 << 20
#: Document ids up to this many are sent to all tasks instead of joined by a shuffle.
MAX_IDS = 2_000_000


def group_near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of at least 0.8; ``component_id`` is the smallest doc_id reached
    over links.  Words are separated by white space and A-Z count as a-z.  Fewer
    than 5 words are one shingle; an empty or null text has none and no links.
    doc_id is unique and not null; extra columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_shingles(texts))
    index = stored(texts.mapInArrow(lambda batches: _index(batches, frequent.value), _INDEX), "shingle-index")
    same_set = ["n_shingles", "set_hash", "set_check"]
    leaders = index.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("leader"))
    entries = (index.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", "n_shingles", "n_frequent", F.explode("signatures").alias("signature")))
    shared = stored(entries.repartition("signature")
                    .sortWithinPartitions("signature", F.col("n_shingles") - F.col("n_frequent"), "doc_id")
                    .mapInArrow(_shared_entries, _SHARED), "shared-entries")
    near_centre = stored(shared.where((F.col("doc_id") != F.col("centre")) & (
        5 * F.least("n_shingles", "centre_shingles") >= 4 * F.greatest("n_shingles", "centre_shingles"))).select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct(), "near-centre")
    to_centre = stored(_compared(near_centre, texts), "near-links")
    links = to_centre.where("similar").select("a", "b")
    between = _between_groups(shared, to_centre, components(links)).join(near_centre, ["a", "b"], "left_anti")
    more = _compared(stored(between, "between-groups"), texts).where("similar").select("a", "b")
    groups = components(links.unionByName(more)).withColumnRenamed("node", "leader")
    joined = leaders.join(groups, "leader", "left").select(
        *same_set, F.coalesce("component", "leader").alias("component_id"))
    return (index.select("doc_id", *same_set).join(joined, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


_INDEX = "doc_id long, n_shingles long, n_frequent long, set_hash long, set_check long, signatures array<long>"
_SHARED = "signature long, doc_id long, n_shingles long, n_frequent long, centre long, centre_shingles long"


def _between_groups(shared: DataFrame, to_centre: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that share an index entry, may be similar and are in different groups."""
    placed = (shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("signature"))
    placed = placed.join(mixed, "signature", "left_semi")
    size, often = F.col("n_shingles"), F.col("n_frequent")
    # Rare shingles that the index holds, and the others of the set.
    indexed = F.least(size - often, size - F.floor((4 * size + 4) / 5) + 1)
    placed = placed.select("signature", "doc_id", "component", size, often, (size - indexed).alias("rest"), "centre_shingles",
                           F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    placed = placed.join(to_centre.select("a", "b", "common", "edits"), ["a", "b"], "left").drop("a", "b")
    a, b = placed.alias("a"), placed.alias("b")
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    met = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.component") < F.col("b.component"))
                 & (9 * F.when(F.col("a.signature") % 2 == 0, F.least("a.n_shingles", "b.n_shingles"))
                    .otherwise(F.least("a.n_frequent", "b.n_frequent")) >= 4 * total)
                 & F.coalesce(9 * _most_in_common() >= 4 * total, F.lit(True)))
    # Of all they share, similar sets share enough rare shingles here, or without any enough frequent ones.
    pairs = met.groupBy(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).agg(
        F.sum(F.when(F.col("a.signature") % 2 == 0, 1).otherwise(0)).alias("rare"), F.max(total).alias("total"),
        F.max(F.greatest("a.rest", "b.rest")).alias("rest"), F.max(F.least("a.n_frequent", "b.n_frequent")).alias("frequent"))
    most = F.when(F.col("rare") > 0, F.col("rare") + F.col("rest")).otherwise(F.col("frequent"))
    return pairs.where(9 * most >= 4 * F.col("total")).select("a", "b")


def _most_in_common() -> Column:
    """How many shingles ``a`` and ``b`` share at most, by what each shares with their centre.

    A shingle of both is one of the centre that neither lacks, or one that both
    add.  So they share what is left of the centre after the edits of both, and
    one more for each edit in common.  An edit whose bit the other side lacks
    isn't common.  Null if either wasn't compared with the centre.
    """
    def common_edits(one: str, other: str) -> Column:
        edits = F.col(f"{one}.n_shingles") + F.col(f"{one}.centre_shingles") - 2 * F.col(f"{one}.common")
        own = [F.bit_count(F.get(f"{one}.edits", F.lit(k)).bitwiseAND(F.bitwise_not(F.get(f"{other}.edits", F.lit(k)))))
               for k in range(EDIT_BITS // 64)]
        return edits - reduce(add, own)

    # least() skips nulls, but both sides are null together.
    return (F.col("a.common") + F.col("b.common") - F.col("a.centre_shingles")
            + F.least(common_edits("a", "b"), common_edits("b", "a")))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, similar, common, edits`` of the pairs ``a, b``: whether their whole
    sets are similar, how many shingles they share, and bits of the others."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(texts.join(broadcast_if_small(ids, MAX_IDS), "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id long, shingles binary"), "shingle-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, sizes, edits = [], [], []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([left, right]))
                twice = both[1:] == both[:-1]
                shared.append(int(twice.sum()))
                sizes.append(len(both))
                bits = np.zeros(EDIT_BITS, bool)
                bits[both[~(np.append(twice, False) | np.append(False, twice))] % np.uint64(EDIT_BITS)] = True
                edits.append(np.packbits(bits).view(np.int64))
            common = np.array(shared, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(9 * common >= 4 * np.array(sizes, np.int64)), pa.array(common),
                 pa.array(edits, pa.list_(pa.int64()))], names=["a", "b", "similar", "common", "edits"])

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long, similar boolean, common long, edits array<long>"))


def _shingles(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first text, the distinct shingles of each in order, joined, and where each set begins."""
    data, at = text_bytes(batch.column(1))
    for first, last in slices(at, SLICE_BYTES):
        part = data[at[first]:at[last]]
        begins, _, starts = SPACED.words(part, at[first:last + 1] - at[first])
        words = SPACED.hashes(part, begins)
        grams = ngram_hashes(words, SHINGLE_WORDS)
        sets = []
        for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
            found = grams[low:high - SHINGLE_WORDS + 1] if high - low >= SHINGLE_WORDS else ngram_hashes(words[low:high], max(1, high - low))
            found = np.sort(found)
            sets.append(found[np.append(True, found[1:] != found[:-1])[:len(found)]])
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(found) for found in sets])])


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """The leading bits of shingles that are in at least FREQUENT documents, in order.

    Tasks send sorted arrays of such numbers, 4 bytes each, to as many buckets
    as the shuffle needs.  Numbers that only share their leading bits may pass
    for a frequent shingle, which doesn't change what is found similar.
    """
    spark = texts.sparkSession
    bits = max(4, math.ceil(math.log2(4 * int(spark.conf.get("spark.sql.shuffle.partitions")))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, max_bytes=16 * SLICE_BYTES):
            keys = np.sort(np.concatenate([np.empty(0, np.uint64), *(grams for _, grams, _ in _shingles(batch))]) >> np.uint64(32 - bits))
            # A number that repeats more often than it must is sent as often as it must.
            keys = np.concatenate([keys[:FREQUENT], keys[FREQUENT:][keys[FREQUENT:] != keys[:-FREQUENT]]])
            edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(32)).tolist() + [len(keys)]
            low = keys.astype(np.uint32)
            rows = [(bucket, low[a:b].tobytes()) for bucket, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int32()),
                                              pa.array([row[1] for row in rows], pa.binary())], names=["bucket", "keys"])

    def merge(table: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32))
        keys, times = np.unique(keys, return_counts=True)
        keys, times = keys[times >= FREQUENT], times[times >= FREQUENT]
        bucket = table.column("bucket")[0].as_py() << 32
        return pa.table({"key": keys.astype(np.int64) + bucket, "level": np.log2(times).astype(np.int32)})

    found = stored(texts.mapInArrow(pack, "bucket int, keys binary").groupBy("bucket")
                   .applyInArrow(merge, "key long, level int"), "frequent-shingles")
    level, total = 0, 0
    for row in found.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > MAX_FREQUENT:
            level = row.level + 1
            break
    keys = np.sort(found.where(F.col("level") >= level).select("key").toArrow().column("key").to_numpy()).astype(np.uint64)
    return np.append(np.uint64(bits), keys)


def _is_frequent(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    bits, keys = frequent[0], frequent[1:]
    if not len(keys):
        return np.zeros(len(grams), bool)
    wanted = grams >> (np.uint64(32) - bits)
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted


def _index(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, grams, starts in _shingles(batch):
            common = _is_frequent(grams, frequent)
            rows = []
            for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
                own = grams[low:high]
                rows.append((len(own), int(common[low:high].sum()), *(int(x) for x in (own.sum(), mix(own).sum())),
                             _signatures(own, common[low:high])))
            size, often, total, check, signatures = zip(*rows)
            lengths = np.concatenate([[0], np.cumsum([len(x) for x in signatures])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(rows)), pa.array(size, pa.int64()), pa.array(often, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (total, check)),
                 pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(signatures).view(np.int64)))],
                names=["doc_id", "n_shingles", "n_frequent", "set_hash", "set_check", "signatures"])


def _signatures(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The index entries of one set: even for rare shingles, odd for frequent ones.

    A similar set lacks fewer than ``prefix`` of these shingles.
    """
    size = len(grams)
    prefix = size - (4 * size + 4) // 5 + 1 if size else 0
    rare = grams[~common][:prefix]
    found = [rare & ~np.uint64(1)]
    lacking = prefix - len(rare)
    if lacking > 0:
        often = grams[common]
        if size <= PAIRED_TO:
            found.append(often[:lacking] | np.uint64(1))
        if size >= PAIRED_FROM:
            # All but one shingle of each class count: a similar set then has two of some class.
            kind = (often >> np.uint64(8)).astype(np.int64) % CLASSES
            order = np.argsort(kind, kind="stable")
            first = np.zeros(len(often), bool)
            first[order[np.flatnonzero(np.diff(kind[order], prepend=-1))]] = True
            taken = int(np.searchsorted(np.cumsum(~first), lacking)) + 1
            often, kind = often[:taken], kind[:taken]
            for one in np.unique(kind):
                members = often[kind == one]
                left, right = np.triu_indices(len(members), 1)
                found.append(mix(members[left] * np.uint64(0x9E3779B97F4A7C15) + members[right]) | np.uint64(1))
    return np.concatenate(found)


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature those that share it with another row, each
    with the first document of the signature as its centre."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(name).to_numpy() for name in ("signature", "doc_id", "n_shingles", "n_frequent")])
        centre, waits = None, False
        if held is not None:  # the last row so far goes on, with its centre and whether it is still alone
            row, centre, waits = held
            rows = np.concatenate([row, rows], axis=1)
        new = np.append(True, rows[0, 1:] != rows[0, :-1])
        begins = np.flatnonzero(new)
        centres = rows[1:3, begins]
        if centre is not None:
            centres[:, 0] = centre
        size = np.diff(begins, append=len(new))
        run = np.cumsum(new) - 1
        show = (size > 1)[run]
        if held is not None and not waits:
            show[0] = False
        held = (rows[:, -1:], centres[:, -1], bool(new[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (*rows[:, show], *centres[:, run][:, show])],
                                         names=["signature", "doc_id", "n_shingles", "n_frequent", "centre", "centre_shingles"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, grams, starts in _shingles(batch):
            sets = [grams[low:high].tobytes() for low, high in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())],
                                             names=["doc_id", "shingles"])
