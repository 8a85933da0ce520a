from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wirestats.plans import rollups, rollups_sql


def test_daily_rollup_matches_sql(spark, sf_mid):
    assert_same(rollups.daily_rollup(spark, sf_mid), duck(sf_mid, rollups_sql.DAILY_CONNECTION_TOTALS))


def test_daily_rollup_with_os_version_matches_sql(spark, sf_mid):
    got = rollups.daily_rollup_with_os_version(spark, sf_mid)
    assert_same(got, duck(sf_mid, rollups_sql.DAILY_CONNECTION_TOTALS_WITH_OS_VERSION))
    keys = [c for c in got.columns if c not in ("ts", "c")]
    assert got.count() == got.select(*keys).distinct().count()


def test_flatten_entries_matches_sql(spark, sf_small):
    assert_same(rollups.flatten_entries(spark, sf_small), duck(sf_small, rollups_sql.FLAT_REPORT_ENTRIES))


def test_hidden_key_duplicates_matches_sql(spark, sf_mid):
    assert_same(rollups.hidden_key_duplicates(spark, sf_mid), duck(sf_mid, rollups_sql.SHARED_VISIBLE_KEYS))


def test_odd_tables_rollup(spark, odd_dir):
    assert_same(rollups.daily_rollup(spark, odd_dir), duck(odd_dir, rollups_sql.DAILY_CONNECTION_TOTALS))


def test_rollup_totals_equal_counted_entries(spark, sf_small):
    from wirestats.operators import rollup as R
    from wirestats.sources.tables import Tables
    t = Tables(spark, sf_small)
    entries = R.counted_entries(t.reports, t.allowlist, "2024-03-01", "2024-04-01")
    total = entries.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    rolled = R.rollup_entries(entries).agg(F.sum("c")).first()[0]
    assert total == rolled
