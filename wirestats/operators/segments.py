"""Customer segments by driver mix: k-means over per-group driver shares.

Each group is one row holding its vector of connection shares per driver as
an array column.  Initial centres come from Spark ML's k-means (k-means||
seeding); Lloyd iterations then run to an exact fixed point, where every
centre is the mean of its members and no group is nearer another centre.
Each iteration is one distributed aggregation over the checkpointed vectors;
only the k centres (k x drivers numbers) travel to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestats.session import cut_lineage

def driver_mix_vectors(rollup: DataFrame, drivers: list[str]) -> DataFrame:
    """(gid, v) for groups with total connections above 0, where v[i] is the
    group's share of connections made with ``drivers[i]``."""
    index = rollup.sparkSession.createDataFrame([(d, i) for i, d in enumerate(drivers)], "d string, i int")
    per = (rollup.where(F.col("gid").isNotNull())
           .groupBy("gid", "d").agg(F.sum("c").cast("double").alias("s"))
           .join(index, "d"))
    grouped = (per.groupBy("gid")
               .agg(F.map_from_entries(F.collect_list(F.struct("i", "s"))).alias("m"), F.sum("s").alias("total"))
               .where(F.col("total") > 0))
    n = len(drivers)
    vector = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                         lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)) / F.col("total"))
    return grouped.select("gid", vector.alias("v"))


def _sq_dist(center) -> Column:
    c = F.array(*[F.lit(float(x)) for x in center])
    return F.aggregate(F.zip_with(F.col("v"), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def _assign(vectors: DataFrame, centers) -> DataFrame:
    with_d = vectors.withColumn("dists", F.array(*[_sq_dist(c) for c in centers]))
    return (with_d.withColumn("d2", F.array_min("dists"))
            .withColumn("cluster", (F.array_position("dists", F.col("d2")) - 1).cast("int"))
            .drop("dists"))


def _means(assigned: DataFrame, n: int) -> dict:
    stats = (assigned.select("cluster", F.posexplode("v").alias("i", "x"))
             .groupBy("cluster", "i").agg(F.avg("x").alias("m"))
             .collect())
    out: dict = {}
    for r in stats:
        out.setdefault(r["cluster"], [0.0] * n)[r["i"]] = float(r["m"])
    return out


def kmeans_fixed_point(vectors: DataFrame, n: int, k: int = 8, seed: int = 7) -> DataFrame:
    """(gid, cluster, distance) at a k-means fixed point.

    ``k`` is lowered to the number of distinct vectors when that is smaller,
    so every cluster can be non-empty.
    """
    spark = vectors.sparkSession
    vectors = cut_lineage(vectors)
    k = min(k, vectors.select("v").distinct().limit(k).count())
    if k == 0:
        return spark.createDataFrame([], "gid string, cluster int, distance double")
    if k == 1:  # nothing to seed
        centers = [[0.0] * n]
    else:
        model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(
            vectors.withColumn("features", array_to_vector("v")))
        centers = [[float(x) for x in c] for c in model.clusterCenters()]
    moved = 1.0
    while moved > 1e-12:
        assigned = _assign(vectors, centers)
        new = _means(assigned, n)
        if len(new) < k:
            # An empty cluster takes the group farthest from its centre.
            far = assigned.orderBy(F.col("d2").desc(), F.col("gid")).select("v").first()["v"]
            empty = min(j for j in range(k) if j not in new)
            centers = [new.get(j, centers[j]) for j in range(empty)] + [[float(x) for x in far]] + [
                new.get(j, centers[j]) for j in range(empty + 1, len(centers))]
            continue
        updated = [new[j] for j in range(len(centers))]
        moved = max(abs(a - b) for u, c in zip(updated, centers) for a, b in zip(u, c))
        centers = updated
    final = _assign(vectors, centers)
    return final.select("gid", "cluster", F.sqrt("d2").alias("distance"))
