"""Groups with nearly the same set of (driver, version, platform) combinations.

A set-similarity self-join with prefix filtering (the AllPairs method):
elements are ordered globally from rarest to most common, and each group
keeps only the first ``|S| - ceil(t*|S|) + 1`` elements of its set in that
order.  Two sets with Jaccard similarity at least ``t`` always share an
element of their prefixes, so pairs that share a prefix element are a
complete candidate set; a size filter (``t*|A| <= |B| <= |A|/t``) prunes it
further.  Candidates are verified with their exact Jaccard similarity from
a join on shared elements, so no qualifying pair is missed and the reported
similarity is exact.

Prefixes hold the rarest elements, so the candidate join does not fan out on
popular elements; every step is a grouped aggregation or an equi-join, with
no cross join and no group's elements collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_elements(rollup: DataFrame, min_size: int = 5) -> DataFrame:
    """Distinct (gid, e, size) with e a 64-bit key of (d, dv, p), NULL a
    value; only groups with at least ``min_size`` elements."""
    key = F.to_json(F.struct(F.col("d"), F.col("dv"), F.col("p")))
    elems = (rollup.where(F.col("gid").isNotNull())
             .select("gid", F.xxhash64(key).alias("e")).distinct())
    sizes = elems.groupBy("gid").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_size)
    return elems.join(sizes, on="gid", how="inner")


def prefixes(elems: DataFrame, threshold: float) -> DataFrame:
    """(gid, e, size) for the prefix elements of each group."""
    freq = elems.groupBy("e").agg(F.count(F.lit(1)).alias("freq"))
    ranked = elems.join(freq, on="e").withColumn(
        "rank", F.row_number().over(Window.partitionBy("gid").orderBy("freq", "e")))
    keep = F.col("size") - F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-9)) + 1
    return ranked.where(F.col("rank") <= keep).select("gid", "e", "size")


def similar_groups(rollup: DataFrame, threshold: float = 0.8, min_size: int = 5) -> DataFrame:
    elems = group_elements(rollup, min_size)
    pre = prefixes(elems, threshold)
    a = pre.select(F.col("gid").alias("gid_a"), "e", F.col("size").alias("size_a"))
    b = pre.select(F.col("gid").alias("gid_b"), "e", F.col("size").alias("size_b"))
    t = F.lit(threshold)
    candidates = (a.join(b, on="e")
                  .where((F.col("gid_a") < F.col("gid_b"))
                         & (F.col("size_b") >= F.col("size_a") * t - 1e-9)
                         & (F.col("size_a") >= F.col("size_b") * t - 1e-9))
                  .select("gid_a", "gid_b", "size_a", "size_b").distinct())
    ea = elems.select(F.col("gid").alias("gid_a"), "e")
    eb = elems.select(F.col("gid").alias("gid_b"), "e")
    shared = (candidates.join(ea, on="gid_a").join(eb, on=["gid_b", "e"])
              .groupBy("gid_a", "gid_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("inter")))
    jaccard = F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    return (shared.withColumn("similarity", jaccard.cast("double"))
            .where(F.col("similarity") >= threshold - 1e-12)
            .select("gid_a", "gid_b", "similarity"))
