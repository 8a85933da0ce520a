import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wirestats.operators import classify as K
from wirestats.operators import enrich as E
from wirestats.operators import forecast as FC
from wirestats.plans import advanced, advanced_sql, usage
from wirestats.plans.inputs import Inputs


def test_server_version_changes_match_sql(spark, sf_mid):
    assert_same(advanced.server_version_changes(spark, sf_mid),
                duck(sf_mid, advanced_sql.SERVER_VERSION_TRANSITIONS))


def test_server_version_changes_on_odd_tables(spark, odd_dir):
    assert_same(advanced.server_version_changes(spark, odd_dir),
                duck(odd_dir, advanced_sql.SERVER_VERSION_TRANSITIONS))


def test_connection_anomalies_match_sql(spark, sf_mid):
    assert_same(advanced.connection_anomalies(spark, sf_mid), duck(sf_mid, advanced_sql.DRIVER_DAY_OUTLIERS))


def test_approx_active_groups_within_bound(spark, sf_mid):
    exact = {r["day"]: r["groups"] for r in usage.active_groups_daily(spark, sf_mid).collect()}
    approx = {r["day"]: r["groups_approx"] for r in advanced.approx_active_groups(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_approx_distinct_platforms_within_bound(spark, sf_mid):
    i = Inputs(spark, sf_mid)
    exact = {r["d"]: r["n"] for r in i.entries(all_dates=True).where("p is not null").groupBy("d")
             .agg(F.count_distinct("p").alias("n")).collect()}
    approx = {r["d"]: r["platforms_approx"] for r in advanced.approx_distinct_platforms(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf_mid):
    from wirestats.operators.usage import group_day_values
    values = group_day_values(Inputs(spark, sf_mid).rollup()).toPandas()
    got = {r["d"]: r for r in advanced.approx_connection_quantiles(spark, sf_mid).collect()}
    for d, grp in values.groupby("d"):
        v = np.sort(grp["v"].to_numpy())
        n = len(v)
        assert got[d]["group_days"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            x = got[d][name]
            assert x in set(v)
            assert (v <= x).sum() >= (q - 0.01) * n
            assert (v < x).sum() <= (q + 0.01) * n


def test_heavy_hitters_bounds(spark, sf_mid):
    rollup = Inputs(spark, sf_mid).rollup().where("gid is not null").toPandas()
    true = rollup.groupby("gid")["c"].sum()
    total = true.sum()
    got = {r["gid"]: r["est_connections"] for r in advanced.approx_top_groups(spark, sf_mid).collect()}
    for gid, value in true.items():
        if value >= 0.01 * total:
            assert gid in got
        if value < 0.005 * total:
            assert gid not in got
    for gid, est in got.items():
        assert abs(est - true[gid]) <= 0.005 * total


def _jaccard_pairs(rollup: pd.DataFrame, threshold: float):
    sets = {}
    for row in rollup.itertuples(index=False):
        if row.gid is not None:
            sets.setdefault(row.gid, set()).add((row.d, row.dv, row.p))
    sets = {g: s for g, s in sets.items() if len(s) >= 5}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_similar_groups_match_brute_force(spark, sf_mid):
    rollup = Inputs(spark, sf_mid).rollup().select("gid", "d", "dv", "p").toPandas()
    rollup = rollup.astype(object).where(rollup.notna(), None)
    expected = _jaccard_pairs(rollup, 0.8)
    got = {(r["gid_a"], r["gid_b"]): r["similarity"] for r in advanced.similar_groups(spark, sf_mid).collect()}
    assert set(got) == set(expected)
    for pair, j in got.items():
        assert abs(j - expected[pair]) < 1e-9


def test_similar_groups_finds_planted_pairs(spark):
    # Made-up rollup rows: groups g1/g2 share 9 of 10 elements, g3 is unrelated.
    rows = []
    for g, items in {"g1": range(10), "g2": range(1, 11), "g3": range(50, 56), "g4": range(50, 56)}.items():
        rows += [("drv", f"v{i}", g, None if i == 3 else f"p{i}", 5) for i in items]
    df = spark.createDataFrame(rows, "d string, dv string, gid string, p string, c bigint")
    from wirestats.operators.similarity import similar_groups
    got = {(r.gid_a, r.gid_b): r.similarity for r in similar_groups(df, threshold=0.6).collect()}
    assert set(got) == {("g1", "g2"), ("g3", "g4")}
    assert abs(got[("g1", "g2")] - 9 / 11) < 1e-12 and got[("g3", "g4")] == 1.0


def test_kmeans_is_a_fixed_point(spark, sf_mid):
    i = Inputs(spark, sf_mid)
    drivers = sorted(r[0] for r in i.allowlist.select("driver_name").collect())
    from wirestats.operators.segments import driver_mix_vectors
    vectors = {r["gid"]: np.array(r["v"]) for r in driver_mix_vectors(i.rollup(), drivers).collect()}
    got = {r["gid"]: (r["cluster"], r["distance"]) for r in advanced.cluster_groups_by_driver_mix(spark, sf_mid).collect()}
    assert set(got) == set(vectors)
    k = len({c for c, _ in got.values()})
    assert k == min(8, len({tuple(v) for v in vectors.values()}))
    assert sorted({c for c, _ in got.values()}) == list(range(k))
    centres = {}
    for c in range(k):
        members = np.array([vectors[g] for g, (cc, _) in got.items() if cc == c])
        centres[c] = members.mean(axis=0)
    for g, (c, dist) in got.items():
        own = np.linalg.norm(vectors[g] - centres[c])
        assert abs(own - dist) <= 1e-9
        for other in centres.values():
            assert own <= np.linalg.norm(vectors[g] - other) + 1e-9


def test_forecast_recovers_trend_and_weekly_pattern(spark):
    # Made-up series: linear trend plus a weekend dip, 10 weeks of history.
    start = dt.date(2024, 1, 1)
    rows = []
    for t in range(84):
        day = start + dt.timedelta(days=t)
        y = 100 + 2 * t - (40 if day.weekday() >= 5 else 0)
        rows.append(("drv", day, float(y)))
    series = spark.createDataFrame(rows, "d string, day date, connections double")
    train = series.where(F.col("day") < F.lit(start + dt.timedelta(days=70)))
    got = {r["day"]: r["forecast"] for r in FC.forecast_daily(series, start + dt.timedelta(days=70)).collect()}
    assert len(got) == 14
    for day, y, in [(r[1], r[2]) for r in rows[70:]]:
        assert abs(got[day] - y) < 1e-6


def test_forecast_job_covers_every_driver(spark, sf_small):
    got = advanced.forecast_daily_connections(spark, sf_small).toPandas()
    assert (got.groupby("d").size() == 14).all()
    assert got["day"].min() == dt.date(2024, 4, 1) and got["day"].nunique() == 14
    assert (got["lower"] <= got["forecast"]).all() and (got["forecast"] <= got["upper"]).all()


def test_platform_family_held_out_accuracy(spark, sf_mid):
    i = Inputs(spark, sf_mid)
    pairs = i.entries(all_dates=True).where("p is not null").select("d", "p").distinct()
    labelled = K.training_pairs(E.enrich(pairs, i.allowlist), i.allowlist)
    bucket = F.abs(F.xxhash64("p")) % 5
    model = K.fit(labelled.where(bucket != 0))
    test = labelled.where(bucket == 0)
    scored = K.predict(model, test.select("d", "p")).join(test.select("d", "p", F.col("family").alias("truth")), ["d", "p"])
    acc = scored.select(F.avg((F.col("family") == F.col("truth")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_sample_platform_strings_draws_valid_rows(spark, sf_mid):
    i = Inputs(spark, sf_mid)
    entries = i.entries(all_dates=True).where("p is not null")
    no_rule = {r[0] for r in i.allowlist.where("rule is null").select("driver_name").collect()}
    available = entries.groupBy("d").agg(F.collect_set("p").alias("ps")).collect()
    got = usage.sample_platform_strings(spark, sf_mid).collect()
    assert len(got) == len({(r.d, r.p) for r in got})
    by_driver = {}
    for r in got:
        by_driver.setdefault(r.d, set()).add(r.p)
    for r in available:
        if r.d in no_rule:
            assert by_driver.get(r.d, set()) <= set(r.ps)
            assert len(by_driver.get(r.d, set())) == min(5, len(r.ps))
        else:
            assert r.d not in by_driver


def _vkey(v):
    import re
    words = {"a", "alpha", "b", "beta", "dev", "pre", "preview", "rc", "snapshot"}
    parts = [x for x in re.findall("[0-9]+|[a-z]+", v.lower()) if x[0].isdigit() or x in words]
    return [(2, int(x)) if x[0].isdigit() else (0, x) for x in parts] + [(1, 0)]


def test_versions_sort_by_number_and_after_their_candidates(spark):
    from wirestats.operators.usage import version_key
    ordered = ["1.9", "1.10", "1.10.0-beta2", "1.10.0-rc1", "v1.10.0", "1.10.0.1", "1.123456789011", "1.123456789012", "2.0b1", "2.0"]
    rows = spark.createDataFrame([(v,) for v in reversed(ordered)], "dv string")
    assert [r.dv for r in rows.orderBy(version_key(F.col("dv"))).collect()] == ordered


def test_driver_version_lag_matches_brute_force(spark, sf_mid):
    entries = Inputs(spark, sf_mid).entries().where("dv is not null and gid is not null") \
        .select("gid", "d", "dv", "rt").toPandas()
    expected = {}
    for d, grp in entries.groupby("d"):
        keys = sorted({tuple(_vkey(v)) for v in grp["dv"]}, reverse=True)
        newest = max(grp["dv"].unique(), key=lambda v: (_vkey(v), v))
        for gid, g in grp.groupby("gid"):
            cur = max(zip(g["rt"], g["dv"]), key=lambda x: (x[0], x[1]))[1]
            expected[(gid, d)] = (cur, newest, keys.index(tuple(_vkey(cur))))
    got = {(r.gid, r.d): (r.current_dv, r.newest_dv, r.versions_behind)
           for r in usage.driver_version_lag(spark, sf_mid).collect()}
    assert got == expected


def test_two_phase_top_k_equals_single_window(spark):
    from pyspark.sql import Window
    from wirestats.operators.usage import top_k_per_group
    # Made-up rows: one group holds most rows and many tied values.
    rows = [("hot", f"p{i:05d}", i % 37) for i in range(5000)] + [("cold", f"q{i}", i) for i in range(7)]
    df = spark.createDataFrame(rows, "d string, p string, connections bigint")
    order = [F.col("connections").desc(), F.col("p").asc()]
    got = top_k_per_group(df, ["d"], order, 20, F.col("p")).collect()
    full = (df.withColumn("rank", F.row_number().over(Window.partitionBy("d").orderBy(*order)))
            .where("rank <= 20").collect())
    assert sorted(map(tuple, got)) == sorted(map(tuple, full))


def test_one_driver_mix_is_one_segment(spark):
    from wirestats.operators.segments import driver_mix_vectors, kmeans_fixed_point
    rollup = spark.createDataFrame([("g1", "a", 3), ("g2", "a", 5)], "gid string, d string, c bigint")
    got = kmeans_fixed_point(driver_mix_vectors(rollup, ["a", "b"]), 2).collect()
    assert sorted(map(tuple, got)) == [("g1", 0, 0.0), ("g2", 0, 0.0)]


def test_groups_without_connections_reach_a_threshold_of_zero(spark):
    from wirestats.operators.approx import heavy_hitter_groups
    rollup = spark.createDataFrame([("g1", 0), ("g2", 0)], "gid string, c bigint")
    assert {r.gid for r in heavy_hitter_groups(rollup).collect()} == {"g1", "g2"}
