"""Landed JSON export lines to typed reports.

Each line is parsed once into Spark's VARIANT type with ``try_parse_json``,
which returns NULL instead of failing on invalid text.  Fields are then
read by path with ``try_variant_get`` into the fixed report schema, so the
extended-JSON wrappers are unwrapped by native expressions:

* ``_id`` ``{"$oid": hex}`` gives ``report_id``;
* ``rt`` ``{"$date": iso-text}`` or ``{"$date": {"$numberLong": ms}}`` gives
  a UTC wall-clock TIMESTAMP_NTZ;
* ``gid`` is ``{"$oid": hex}`` or a plain string;
* ``count`` is a JSON integer or ``{"$numberLong": n}``; a quoted string or
  any other value is NULL;
* ``entries`` is an array, or a lone object taken as a one-element array;
  an element that is not an object, and a nested field of the wrong shape,
  are NULL.

Unknown fields (such as ``application``) are dropped.  Blank, invalid or
non-object lines are quarantined with their file, line number and body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestats import schema as S
from wirestats.functions.dates import epoch_millis_to_ntz, iso_to_ntz

BLANK = r"^\s*$"
OBJECT_START = r"^\s*\{"


def _get(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def _report_time(v: Column) -> Column:
    millis = _get(v, '$.rt["$date"]["$numberLong"]', "bigint")
    text = F.when(F.schema_of_variant(F.try_variant_get(v, '$.rt["$date"]', "variant")) == "STRING",
                  _get(v, '$.rt["$date"]'))
    return F.coalesce(epoch_millis_to_ntz(millis), iso_to_ntz(text))


def _group_id(v: Column) -> Column:
    raw = F.try_variant_get(v, "$.gid", "variant")
    plain = F.when(F.schema_of_variant(raw) == "STRING", _get(v, "$.gid"))
    return F.coalesce(_get(v, '$.gid["$oid"]'), plain)


# The entry shape read straight from the variant: a native cast does the
# nested work (absent or mistyped fields become NULL, unknown fields are
# ignored); only ``count`` stays a variant so its JSON type can be checked.
_RAW_TYPE = ("struct<driver: struct<name: string, version: string>, "
             "os: struct<type: string, name: string, architecture: string, version: string>, platform: string>")
_ENTRY_TYPE = f"struct<count: variant, raw: {_RAW_TYPE}>"


def _count(value: Column) -> Column:
    """A JSON integer or ``{"$numberLong": n}``; anything else is NULL."""
    integer = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    return F.coalesce(integer, F.try_variant_get(value, '$["$numberLong"]', "bigint"))


def _entries(v: Column) -> Column:
    as_array = F.try_variant_get(v, "$.entries", f"array<{_ENTRY_TYPE}>")
    lone = F.try_variant_get(v, "$.entries", _ENTRY_TYPE)
    items = F.when(as_array.isNotNull(), as_array).when(lone.isNotNull(), F.array(lone))
    entry = lambda x: F.when(x.isNotNull(), F.struct(_count(x["count"]).alias("count"), x["raw"].alias("raw")))
    return F.transform(items, entry).cast(S.ENTRIES)


def parse_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``accepted`` and, for accepted lines, the typed fields."""
    body = F.col("body")
    # The parser stops after a first value.  As the first of two array elements
    # a line is read only if nothing follows it.
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    whole = F.try_variant_get("pair", "$[1]", "variant").isNotNull() & F.try_variant_get("pair", "$[2]", "variant").isNull()
    parsed = lines.withColumn("pair", pair).withColumn(
        "v", F.when(whole & (_get(F.col("pair"), "$[1]") == "0"), F.try_variant_get("pair", "$[0]", "variant")))
    accepted = F.col("v").isNotNull() & body.rlike(OBJECT_START)
    v = F.col("v")
    return parsed.select(
        "line_id", "file_name", "line_no", "landed_at", "body",
        accepted.alias("accepted"),
        F.when(body.rlike(BLANK), "blank").when(~accepted, "invalid").alias("problem"),
        _get(v, '$._id["$oid"]').alias("report_id"),
        _report_time(v).alias("rt"),
        _group_id(v).alias("gid"),
        _get(v, "$.mv").alias("mv"),
        _entries(v).alias("entries"),
    )


def accepted_reports(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select(*S.PARSED_REPORT_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("line_id", "file_name", "line_no", "body", "problem")


def first_exports(reports: DataFrame) -> DataFrame:
    """Each report once, from its first line by ``line_id``; lines without a
    report id are all kept.  The minimum line per id is a partial aggregate,
    so a report exported very many times is collapsed map-side."""
    keyed = reports.where(F.col("report_id").isNotNull())
    firsts = keyed.groupBy("report_id").agg(F.min("line_id").alias("line_id"))
    kept = keyed.join(firsts, on=["report_id", "line_id"], how="left_semi")
    return kept.unionByName(reports.where(F.col("report_id").isNull()))


def as_report_table(reports: DataFrame) -> DataFrame:
    """Parsed reports in the shape of the raw report table."""
    return reports.select("report_id", "rt", F.lit(None).cast("timestamp_ntz").alias("received_at"),
                          "gid", "mv", "entries")
