"""Sharding through a fixed number of virtual slots.

Records are hashed into a few thousand slots.  Bytes are added up per slot and
whole slots are given to shards, so that only a small, versioned map from slot
to shard decides where a record lies.  Rebalancing edits that map: a slot
leaves its shard only if the shard is over its share.

Everything here is DataFrame expressions; the map has one row per slot, however
many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def into_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every document.

    A null text has no bytes.  Equal texts are spread over the slots like any
    others, since only doc_id is hashed; extra columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_loads(records: DataFrame) -> DataFrame:
    """``virtual_slot, records, bytes`` of each slot that holds a record."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("records"), F.sum("size").alias("bytes"))


def slot_map(loads: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """``virtual_slot, records, bytes, shard``: a map that evens out the bytes of shards 0 to ``shards`` - 1.

    Slots are placed from the largest to the smallest.  A slot stays in the
    shard that ``previous`` gives it while that shard is within an even share;
    otherwise it goes to the shard with the fewest bytes so far.
    """
    if previous is None:
        placed = loads.withColumn("before", F.lit(None).cast("int"))
    else:
        placed = loads.join(F.broadcast(previous.select("virtual_slot", F.col("shard").alias("before"))), "virtual_slot", "left")
    ranked = placed.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "records", "before")), asc=False).alias("slots"),
        F.ceil(F.sum("bytes") / shards).alias("share"))

    def place(state: Column, slot: Column) -> Column:
        held = state["held"]
        fits = slot["before"].isNotNull() & (slot["before"] < shards) & (
            F.get(held, slot["before"]) + slot["bytes"] <= F.col("share"))
        shard = F.when(fits, slot["before"]).otherwise((F.array_position(held, F.array_min(held)) - 1).cast("int"))
        return F.struct(
            F.transform(held, lambda size, at: size + F.when(at == shard, slot["bytes"]).otherwise(F.lit(0))).alias("held"),
            F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("held"), F.array().cast("array<int>").alias("shards"))
    chosen = F.aggregate("slots", start, place, lambda state: state["shards"])
    return (ranked.select(F.explode(F.arrays_zip("slots", chosen.alias("shard"))).alias("row"))
            .select("row.slots.virtual_slot", "row.slots.records", "row.slots.bytes", "row.shard"))


def save_map(assigned: DataFrame, path: str, version: int) -> DataFrame:
    """Store a map as ``version`` of the table at ``path`` and read it back; older versions stay."""
    assigned.coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")
    return assigned.sparkSession.read.parquet(f"{path}/version={version}")


def place_records(records: DataFrame, assigned: DataFrame) -> DataFrame:
    """Each record with its ``shard`` and its ``slot``, its place in the shard from 0 without gaps.

    Records are numbered within their virtual slot, so no task orders a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = assigned.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id")
    return (records.join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", F.col("offset") + F.row_number().over(within) - 1).drop("offset"))
