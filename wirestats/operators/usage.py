"""Usage reports over rollup rows and counted entries.

Every report here aggregates first (partial aggregation happens in each map
task) and only then applies windows or joins, so window partitions hold
pre-aggregated rows bounded by days, drivers or versions, never raw rows of
one hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirestats.functions.dates import parts_date, utc_date, week_start
from wirestats.functions.joins import broadcast_if_small
from wirestats.session import stored


def _groups() -> Column:
    return F.count_distinct("gid").alias("groups")


def _connections(col: str = "c") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("connections")


def rollup_date(rollup: DataFrame) -> Column:
    return parts_date(F.col("year"), F.col("month"), F.col("day"))


def with_date(rollup: DataFrame, name: str = "day") -> DataFrame:
    return rollup.withColumn(name, rollup_date(rollup))


def parse_status_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("d", "parse_status")
            .agg(F.count(F.lit(1)).alias("rows"), _connections()))


def platform_string_catalog(entries: DataFrame, enriched_pairs: DataFrame) -> DataFrame:
    """Per (d, p) with non-NULL p: volume, groups, first and last day and the
    parse status of the string.  ``enriched_pairs`` holds (d, p, parse_status)."""
    stats = (entries.where(F.col("p").isNotNull())
             .groupBy("d", "p")
             .agg(F.count(F.lit(1)).alias("entries"), _connections("count"), _groups(),
                  utc_date(F.min("rt")).alias("first_day"), utc_date(F.max("rt")).alias("last_day")))
    return stats.join(enriched_pairs.select("d", "p", "parse_status"), on=["d", "p"], how="left")


# Buckets of the first top-k pass: a group's rows are ranked in this many
# independent tasks before the final rank, so no task ranks all of them.
TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread: Column, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group under a total ``order``, exactly.

    The first pass keeps the top k of each (group, bucket of ``spread``);
    every row of the group's top k is in its bucket's top k, and every row
    ranked above it survives, so the final rank over at most
    ``k * TOP_K_BUCKETS`` rows per group equals the rank over all rows.
    """
    bucket = F.pmod(F.xxhash64(spread), F.lit(TOP_K_BUCKETS))
    first = (df.withColumn("__b", bucket)
             .withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__b").orderBy(*order)))
             .where(F.col("__r") <= k).drop("__b", "__r"))
    return (first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col(rank_name) <= k))


def parse_error_samples(catalog: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` failing platform strings of each driver by connections
    (ties by platform text in binary order)."""
    failing = catalog.where(F.col("parse_status") == "error")
    ranked = top_k_per_group(failing, ["d"], [F.col("connections").desc(), F.col("p").asc()], top, F.col("p"))
    return ranked.select("d", "rank", "p", "connections", "groups")


def sample_platform_strings(entries: DataFrame, allowlist: DataFrame, per_driver: int = 5,
                            seed: int = 17) -> DataFrame:
    """Up to ``per_driver`` distinct platform strings of each driver without a
    parsing rule, drawn uniformly: strings are ranked by a seeded hash, which
    is a uniform random order that every executor computes alike."""
    no_rule = allowlist.where(F.col("rule").isNull()).select(F.col("driver_name").alias("d"))
    pairs = (entries.where(F.col("p").isNotNull()).select("d", "p").distinct()
             .join(broadcast_if_small(no_rule), on="d", how="left_semi"))
    order = [F.xxhash64(F.lit(seed), F.col("p")), F.col("p")]
    return top_k_per_group(pairs, ["d"], order, per_driver, F.col("p"), "n").select("d", "p")


def driver_daily_totals(entries: DataFrame) -> DataFrame:
    return (entries.groupBy(utc_date(F.col("rt")).alias("day"), "d")
            .agg(_connections("count"), F.count(F.lit(1)).alias("entries"), _groups(),
                 F.count_distinct("report_id").alias("reports")))


def driver_version_share(rollup: DataFrame) -> DataFrame:
    per = rollup.groupBy("d", "dv").agg(_connections())
    total = F.sum("connections").over(Window.partitionBy("d"))
    return per.withColumn("share", F.when(total != 0, F.col("connections") / total).cast("double"))


def os_share(rollup: DataFrame) -> DataFrame:
    """Connections and groups per reported (os, osa) with their share of all
    connections; the total is one scalar aggregate, not a global window."""
    per = rollup.groupBy("os", "osa").agg(_connections(), _groups())
    total = rollup.agg(F.sum("c")).first()[0] or 0
    share = F.col("connections") / F.lit(float(total)) if total else F.lit(None)
    return per.withColumn("share", share.cast("double"))


def server_version_matrix(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy("sv", "d")
            .agg(_connections(), _groups(), F.count_distinct("dv").alias("driver_versions")))


def language_version_adoption(enriched: DataFrame) -> DataFrame:
    parsed = (enriched.where(F.col("parse_status") == "parsed")
              .withColumn("version", F.coalesce("lver", "lver_java"))
              .where(F.col("version").isNotNull()))
    return parsed.groupBy("d", "version").agg(_connections(), _groups())


def framework_usage(enriched: DataFrame) -> DataFrame:
    parsed = (enriched.where((F.col("parse_status") == "parsed")
                             & (F.col("fr").isNotNull() | F.col("fr_name").isNotNull()))
              .withColumn("framework", F.coalesce("fr", "fr_name"))
              .withColumn("framework_version", F.col("fr_version")))
    return parsed.groupBy("d", "framework", "framework_version").agg(_connections(), _groups())


def active_groups_daily(rollup: DataFrame) -> DataFrame:
    per_group = (with_date(rollup).where(F.col("gid").isNotNull())
                 .groupBy("day", "gid").agg(F.sum("c").alias("c")))
    days = with_date(rollup).select("day").distinct()
    counts = per_group.groupBy("day").agg(F.count(F.lit(1)).alias("groups"),
                                          F.count_if(F.col("c") > 0).alias("groups_connected"))
    return (days.join(counts, on="day", how="left")
            .select("day", F.coalesce("groups", F.lit(0)).alias("groups"),
                    F.coalesce("groups_connected", F.lit(0)).alias("groups_connected")))


def groups_per_driver_version(rollup: DataFrame) -> DataFrame:
    per_group = rollup.groupBy("d", "dv", "gid").agg(F.sum("c").alias("c"))
    return (per_group.groupBy("d", "dv")
            .agg(F.count_distinct("gid").alias("groups"),
                 F.count_distinct(F.when(F.col("c") > 0, F.col("gid"))).alias("groups_with_connections")))


def top_groups_by_connections(rollup: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` groups by connections (ties by gid).  The ordered limit
    keeps a top-k per task and merges them, so no full sort is needed."""
    per = (rollup.where(F.col("gid").isNotNull()).groupBy("gid")
           .agg(_connections(), F.count_distinct("d").alias("drivers")))
    best = per.orderBy(F.col("connections").desc(), F.col("gid").asc()).limit(top)
    w = Window.orderBy(F.col("connections").desc(), F.col("gid").asc())
    return best.withColumn("rank", F.row_number().over(w)).select("rank", "gid", "connections", "drivers")


def group_day_values(rollup: DataFrame) -> DataFrame:
    """Connections per (d, gid, date); a NULL gid is a group of its own."""
    return with_date(rollup).groupBy("d", "gid", "day").agg(F.sum("c").alias("v"))


def exact_percentiles(values: DataFrame, key: str = "d", value: str = "v",
                      quantiles=(("p50", 50), ("p90", 90), ("p99", 99))) -> DataFrame:
    """Nearest-rank percentiles: the smallest value v with at least q*N values <= v.

    Values are first counted per distinct (key, value), so the window that
    accumulates ranks runs over distinct values rather than raw rows.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    w_cum = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.withColumn("cum", F.sum("n").over(w_cum))
              .withColumn("N", F.sum("n").over(Window.partitionBy(key))))
    aggs = [F.min(F.when(F.col("cum") * 100 >= F.col("N") * pct, F.col(value))).alias(name)
            for name, pct in quantiles]
    return ranked.groupBy(key).agg(F.max("N").alias("group_days"), *aggs, F.max(value).alias("max"))


def weekly_rollup(rollup: DataFrame) -> DataFrame:
    dated = with_date(rollup, "date").withColumn("week_start", week_start(F.col("date")))
    return (dated.groupBy("week_start", "d")
            .agg(_connections(), _groups(), F.count_distinct("date").alias("days")))


def monthly_rollup(latest_history: DataFrame) -> DataFrame:
    dated = with_date(latest_history, "date")
    return (dated.groupBy("year", "month", "d")
            .agg(_connections(), _groups(), F.count_distinct("date").alias("days")))


def driver_days(rollup: DataFrame) -> DataFrame:
    """daily(d, D): connections per driver and date (only dates with rows)."""
    return with_date(rollup).groupBy("d", "day").agg(_connections())


def day_over_day_change(month_rollup: DataFrame, start_day: Column, last_day: Column) -> DataFrame:
    """Every driver with rows, on every date from ``start_day`` to ``last_day``.

    The calendar is generated per driver with ``sequence``, so the grid is
    built without a join; the window then runs over one driver's days.
    """
    daily = driver_days(month_rollup)
    grid = daily.select("d").distinct().select("d", F.explode(F.sequence(start_day, last_day)).alias("day"))
    full = (grid.join(daily, on=["d", "day"], how="left")
            .withColumn("connections", F.coalesce("connections", F.lit(0)).cast("bigint")))
    prev = F.lag("connections").over(Window.partitionBy("d").orderBy("day"))
    return (full.withColumn("prev_connections", prev)
            .withColumn("change", F.col("connections") - F.col("prev_connections"))
            .select("d", "day", "connections", "prev_connections", "change"))


def rolling_7day_connections(all_rollup: DataFrame, start_day: Column, end_day: Column) -> DataFrame:
    daily = driver_days(all_rollup).withColumn("dn", F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("d").orderBy("dn").rangeBetween(-6, 0)
    return (daily.withColumn("connections_7d", F.sum("connections").over(w))
            .where((F.col("day") >= start_day) & (F.col("day") < end_day))
            .select("d", "day", "connections", F.col("connections_7d").cast("bigint")))


def cumulative_connections(month_rollup: DataFrame) -> DataFrame:
    daily = driver_days(month_rollup)
    w = Window.partitionBy("d").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("connections").over(w).cast("bigint"))


def driver_first_last_seen(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("d", "dv")
            .agg(F.min("rt").alias("first_seen"), F.max("rt").alias("last_seen"), _connections("count")))


def new_groups_per_day(history: DataFrame, entries: DataFrame) -> DataFrame:
    hist = history.where(F.col("gid").isNotNull()).select("gid", rollup_date(history).alias("day"))
    new = entries.where(F.col("gid").isNotNull()).select("gid", utc_date(F.col("rt")).alias("day"))
    first = hist.unionByName(new).groupBy("gid").agg(F.min("day").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_groups"))


def group_retention_weekly(entries: DataFrame) -> DataFrame:
    weeks = (entries.where(F.col("gid").isNotNull())
             .select("gid", week_start(utc_date(F.col("rt"))).alias("week")).distinct())
    cohort = F.min("week").over(Window.partitionBy("gid"))
    return (weeks.withColumn("cohort_week", cohort)
            .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
            .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("groups")))


def dormant_groups(history: DataFrame, month_rollup: DataFrame) -> DataFrame:
    hist = (history.where(F.col("gid").isNotNull())
            .groupBy("gid")
            .agg(F.max(rollup_date(history)).alias("last_loaded_day"),
                 F.sum("c").cast("bigint").alias("history_connections"))
            .where(F.col("history_connections") > 0))
    active = month_rollup.where((F.col("c") > 0) & F.col("gid").isNotNull()).select("gid").distinct()
    return hist.join(active, on="gid", how="left_anti")


def rank_driver_versions(rollup: DataFrame, top: int = 3) -> DataFrame:
    per = with_date(rollup).groupBy("day", "d", "dv").agg(_connections())
    w = Window.partitionBy("day", "d").orderBy(F.col("connections").desc())
    return (per.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= top)
            .select("day", "d", "dv", "connections", "rank"))


def group_version_changes(entries: DataFrame) -> DataFrame:
    firsts = (entries.where(F.col("gid").isNotNull() & F.col("dv").isNotNull())
              .groupBy("gid", "d", "dv").agg(F.min("rt").alias("first_seen")))
    pair = Window.partitionBy("gid", "d")
    ordered = pair.orderBy("first_seen", "dv")
    return (firsts.withColumn("versions", F.count(F.lit(1)).over(pair))
            .where(F.col("versions") >= 2)
            .withColumn("seq", F.row_number().over(ordered))
            .select("gid", "d", "dv", "first_seen", "seq"))


def multi_driver_groups(rollup: DataFrame) -> DataFrame:
    per = (rollup.where(F.col("gid").isNotNull()).groupBy("gid")
           .agg(F.count_distinct("d").alias("drivers"),
                F.array_sort(F.collect_set("d")).alias("driver_list"), _connections()))
    return per.where(F.col("drivers") >= 2)


def group_daily_summary(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("gid", utc_date(F.col("rt")).alias("day"))
            .agg(_connections("count"), F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("report_id").alias("reports"), F.count_distinct("d").alias("drivers")))


def driver_mix_per_group(rollup: DataFrame) -> DataFrame:
    per = rollup.groupBy("gid", "d").agg(_connections())
    total = F.sum("connections").over(Window.partitionBy("gid"))
    return per.withColumn("share", F.when(total != 0, F.col("connections") / total).cast("double"))


def server_version_share_daily(rollup: DataFrame) -> DataFrame:
    return with_date(rollup).groupBy("day", "sv").agg(_groups(), _connections())


def power_of_two_bucket(count: Column) -> Column:
    """NULL, -1 for negatives, 0 for 0, else the largest power of two <= count.

    A floating-point log gives a first guess; the two integer corrections
    make it exact for every 64-bit count.
    """
    guess = F.pow(F.lit(2.0), F.least(F.floor(F.log2(count)), F.lit(62))).cast("bigint")
    low = F.when(guess > count, (guess / 2).cast("bigint")).otherwise(guess)
    exact = F.when((low < F.lit(2 ** 62)) & (low * 2 <= count), low * 2).otherwise(low)
    return (F.when(count.isNull(), F.lit(None).cast("bigint"))
            .when(count < 0, F.lit(-1).cast("bigint"))
            .when(count == 0, F.lit(0).cast("bigint"))
            .otherwise(exact))


def connection_count_histogram(entries: DataFrame) -> DataFrame:
    return (entries.withColumn("bucket", power_of_two_bucket(F.col("count")))
            .groupBy("d", "bucket")
            .agg(F.count(F.lit(1)).alias("entries"), _connections("count")))


def rollup_reconciliation(entries: DataFrame, rollup: DataFrame) -> DataFrame:
    raw = (entries.groupBy(utc_date(F.col("rt")).alias("day"))
           .agg(_connections("count").alias("entry_connections")))
    rolled = (with_date(rollup).groupBy("day")
              .agg(_connections().alias("rollup_connections"), F.count(F.lit(1)).alias("rollup_rows")))
    return raw.join(rolled, on="day", how="full")


class ReconciliationError(RuntimeError):
    pass


def assert_reconciled(reconciliation: DataFrame) -> None:
    """Fail the load when any day's rollup total differs from its entries."""
    bad = reconciliation.where(~F.col("entry_connections").eqNullSafe(F.col("rollup_connections"))).limit(5).collect()
    if bad:
        raise ReconciliationError(f"rollup totals differ from raw entries on: {[r['day'] for r in bad]}")


def history_drift(latest_history: DataFrame, all_rollup: DataFrame) -> DataFrame:
    loaded = with_date(latest_history).groupBy("day", "d").agg(_connections().alias("loaded"))
    days = loaded.select("day").distinct()
    fresh = (with_date(all_rollup).join(days, on="day", how="left_semi")
             .groupBy("day", "d").agg(_connections().alias("recomputed")))
    return (loaded.join(fresh, on=["day", "d"], how="full")
            .select("day", "d", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                    F.coalesce("recomputed", F.lit(0)).cast("bigint").alias("recomputed"))
            .withColumn("diff", F.col("recomputed") - F.col("loaded")))


def group_active_streaks(rollup: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active dates per group (gaps and islands:
    date minus row number is constant within a run)."""
    days = with_date(rollup).where(F.col("gid").isNotNull()).select("gid", "day").distinct()
    w = Window.partitionBy("gid").orderBy("day")
    islands = days.withColumn("island", F.date_sub("day", F.row_number().over(w)))
    return (islands.groupBy("gid", "island")
            .agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("island"))


def connection_anomalies(all_rollup: DataFrame, start, end, threshold: float = 3.0) -> DataFrame:
    """Driver-days of ``[start, end)`` whose connections lie ``threshold`` or
    more population standard deviations from the previous seven days' mean.

    Each driver with rows in the range gets a full calendar from seven days
    before ``start`` (missing days count 0), built with ``sequence`` per
    driver, so the window runs over one driver's days.
    """
    from wirestats.functions.dates import date_lit
    daily = driver_days(all_rollup)
    in_range = (F.col("day") >= date_lit(start)) & (F.col("day") < date_lit(end))
    drivers = daily.where(in_range).select("d").distinct()
    grid = drivers.select("d", F.explode(F.sequence(F.date_sub(date_lit(start), 7),
                                                    F.date_sub(date_lit(end), 1))).alias("day"))
    full = (grid.join(daily, on=["d", "day"], how="left")
            .withColumn("connections", F.coalesce("connections", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("d").orderBy("day").rowsBetween(-7, -1)
    stats = (full.withColumn("mean_7d", F.avg("connections").over(w))
             .withColumn("std_7d", F.stddev_pop("connections").over(w))
             .withColumn("n_7d", F.count(F.lit(1)).over(w)))
    z = (F.col("connections") - F.col("mean_7d")) / F.col("std_7d")
    return (stats.where(in_range & (F.col("n_7d") == 7) & (F.col("std_7d") > 0))
            .withColumn("z", z)
            .where(F.abs("z") >= threshold)
            .select("d", "day", "connections", "mean_7d", "std_7d", "z"))


# Words that mark a version as earlier than the release of the same number.
PRE_RELEASE_WORDS = ("a", "alpha", "b", "beta", "dev", "pre", "preview", "rc", "snapshot")


def version_key(dv: Column) -> Column:
    """A version's components as text whose order is that of the versions.

    A number sorts by its length and digits, so it may be of any size.  A
    pre-release word (after ``!``) sorts before the end of a version (``#``), and
    that before a further number: 3.12.0-rc1 < 3.12.0 < 3.12.0.1.
    """
    def component(part: Column) -> Column:
        digits = F.ltrim(part, F.lit("0"))
        return F.when(part.isin(*PRE_RELEASE_WORDS), F.concat(F.lit("!"), part)).otherwise(
            F.concat(F.lpad(F.length(digits).cast("string"), 6, "0"), digits))

    parts = F.filter(F.regexp_extract_all(F.lower(dv), F.lit("([0-9]+|[a-z]+)"), 1),
                     lambda part: part.rlike("^[0-9]") | part.isin(*PRE_RELEASE_WORDS))
    return F.concat(F.transform(parts, component), F.array(F.lit("#")))


def driver_version_lag(entries: DataFrame) -> DataFrame:
    """Per group and driver: the version reported last, the newest version
    any group reports for that driver, and how many distinct newer versions
    exist (0 when current).

    Versions are ranked per driver over distinct (driver, version) pairs, a
    table bounded by the number of released versions; each group's current
    version is its version with the latest report time (ties by version).
    """
    known = entries.where(F.col("dv").isNotNull() & F.col("gid").isNotNull())
    versions = (known.select("d", "dv").distinct()
                .withColumn("key", version_key(F.col("dv"))))
    by_driver = Window.partitionBy("d")
    ranked = (versions
              .withColumn("rank", F.dense_rank().over(by_driver.orderBy(F.col("key").desc())))
              .withColumn("newest_dv", F.max_by("dv", F.struct("key", "dv")).over(by_driver)))
    current = (known.groupBy("gid", "d")
               .agg(F.max_by("dv", F.struct("rt", "dv")).alias("dv")))
    return (current.join(ranked, on=["d", "dv"], how="inner")
            .select("gid", "d", F.col("dv").alias("current_dv"), "newest_dv",
                    (F.col("rank") - 1).cast("int").alias("versions_behind")))


def shareable_usage(rollup: DataFrame, least_groups: int = 5) -> DataFrame:
    """Connections per driver, driver version and server version without any row
    that stands for fewer than ``least_groups`` groups.

    Level 3 has all three keys.  Rows of its smaller cells are counted again
    without the server version (level 2), what is still too small by driver alone
    (level 1), and the rest is withheld, so each rollup row counts once at most.
    Ids that differ in letter case are one group; rows without an id add
    connections but no group.

    Rows are first reduced to one per cell and group, which all levels share.
    """
    keys = ["d", "dv", "sv"]
    left = stored(rollup.groupBy(*keys, F.lower("gid").alias("gid")).agg(F.sum("c").alias("c")), "usage-by-group")
    levels = []
    for level in (3, 2, 1):
        own = keys[:level]
        cells = stored(left.groupBy(*own).agg(F.count_distinct("gid").alias("groups"), F.sum("c").alias("connections")), "usage-cells")
        shown, small = cells.where(F.col("groups") >= least_groups), cells.where(F.col("groups") < least_groups)
        levels.append(shown.select(F.lit(level).alias("level"), *(F.col(k) if k in own else F.lit(None).cast("string").alias(k) for k in keys),
                                   "groups", "connections"))
        small = small.select(*(F.col(k).alias(f"small_{k}") for k in own))
        left = left.join(small, [left[k].eqNullSafe(small[f"small_{k}"]) for k in own], "left_semi")
    return levels[0].unionByName(levels[1]).unionByName(levels[2])
