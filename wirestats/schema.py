"""Fixed schemas and column lists shared by the jobs."""

from pyspark.sql import types as T

DRIVER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
])

OS = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("architecture", T.StringType()),
    T.StructField("version", T.StringType()),
])

RAW_ENTRY = T.StructType([
    T.StructField("driver", DRIVER),
    T.StructField("os", OS),
    T.StructField("platform", T.StringType()),
])

ENTRY = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("raw", RAW_ENTRY),
])

ENTRIES = T.ArrayType(ENTRY, containsNull=True)

# One delivered report: a customer group's handshakes seen in one time bucket.
REPORT = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("rt", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("gid", T.StringType()),
    T.StructField("mv", T.StringType()),
    T.StructField("entries", ENTRIES),
])

# Where each field of a flat entry lies in an element of ``entries``.
ENTRY_FIELDS = {
    "count": "count", "d": "raw.driver.name", "dv": "raw.driver.version", "ostype": "raw.os.type", "os": "raw.os.name",
    "osa": "raw.os.architecture", "osv": "raw.os.version", "p": "raw.platform",
}


def reports_with(*fields: str) -> T.StructType:
    """The schema of reports whose entries have only these of ``ENTRY_FIELDS``.

    Parquet files read with it give no other leaf of the entries.  Spark prunes
    nested leaves on its own only where a single one is used."""
    def pruned(struct: T.StructType, paths: list[list[str]]) -> T.StructType:
        below = {}
        for first, *rest in paths:
            below.setdefault(first, []).append(rest)
        return T.StructType([
            T.StructField(f.name, pruned(f.dataType, below[f.name]) if isinstance(f.dataType, T.StructType) else f.dataType)
            for f in struct if f.name in below])

    entry = pruned(ENTRY, [ENTRY_FIELDS[field].split(".") for field in fields])
    return T.StructType([T.StructField("entries", T.ArrayType(entry)) if f.name == "entries" else f for f in REPORT])


# One line of a landed JSON export file.
REPORT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# A parsed JSON report (the typed reports table).
PARSED_REPORT_COLUMNS = ["line_id", "report_id", "rt", "gid", "mv", "entries"]

# Reports of all feeds in one table, partitioned by ``day``, the UTC date of ``rt``.
STORED_REPORT = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("report_id", T.StringType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    *(field for field in REPORT if field.name not in ("report_id", "received_at")),
])

ALLOWLIST = T.StructType([
    T.StructField("driver_name", T.StringType()),
    T.StructField("rule", T.StringType()),
])

# Group keys of the daily rollup that appear in its output, in output order.
VISIBLE_KEYS = ["d", "dv", "gid", "os", "osa", "p", "sv"]
DATE_PARTS = ["day", "month", "year"]
# The OS version is grouped on but not output.
HIDDEN_KEY = "osv"
GROUP_KEYS = VISIBLE_KEYS[:5] + [HIDDEN_KEY] + VISIBLE_KEYS[5:] + DATE_PARTS

ROLLUP_COLUMNS = VISIBLE_KEYS + DATE_PARTS + ["ts", "c"]

ENRICH_COLUMNS = ["lver", "lver_java", "lver_scala", "fr", "fr_name", "fr_version", "parse_status"]

ENRICHED_COLUMNS = ROLLUP_COLUMNS + ENRICH_COLUMNS

HISTORY_COLUMNS = ROLLUP_COLUMNS + ["loaded_at"]

ROLLUP = T.StructType(
    [T.StructField(c, T.StringType()) for c in VISIBLE_KEYS]
    + [T.StructField(c, T.IntegerType()) for c in DATE_PARTS]
    + [T.StructField("ts", T.TimestampNTZType()), T.StructField("c", T.LongType())]
)

ENRICHED = T.StructType(list(ROLLUP.fields) + [T.StructField(c, T.StringType()) for c in ENRICH_COLUMNS])

# ``late`` marks rows that add late reports to a day's full load.  Files without
# the column hold full loads only.
HISTORY = T.StructType(list(ROLLUP.fields) + [
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("late", T.BooleanType()),
])

PARTITION_COLUMNS = ["year", "month", "day"]

# What one load run did.  ``start_day`` is NULL if it had no lower bound, and
# ``newest_day``, the last day with rows, if it loaded nothing.
LOAD_RUN = T.StructType([
    T.StructField("start_day", T.DateType()),
    T.StructField("end_day", T.DateType()),
    T.StructField("newest_day", T.DateType()),
    *(T.StructField(c, T.LongType()) for c in ("rows", "connections", "errors", "no_platform")),
    T.StructField("run", T.StringType()),
])

HISTORY_ENRICHED = T.StructType(list(HISTORY.fields) + [T.StructField(c, T.StringType()) for c in ENRICH_COLUMNS])
