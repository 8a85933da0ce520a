"""Quality of landed JSON export files."""

from __future__ import annotations

import json

import pandas as pd
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field paths the fixed report schema reads; entries' keys are written
# "entries[].key" whether entries is an array or a lone object.
KNOWN_PATHS = (
    "_id", "_id.$oid", "rt", "rt.$date", "rt.$date.$numberLong", "gid", "gid.$oid", "mv", "entries",
    "entries[].count", "entries[].count.$numberLong", "entries[].raw", "entries[].raw.driver",
    "entries[].raw.driver.name", "entries[].raw.driver.version", "entries[].raw.os", "entries[].raw.os.type",
    "entries[].raw.os.name", "entries[].raw.os.architecture", "entries[].raw.os.version",
    "entries[].raw.platform",
)

# Ship this module's functions to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_file_quality(parsed: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, invalid lines and re-exported
    reports (valid lines whose report id appeared in an earlier valid line,
    ordered by landing time, file name and line number).

    The first line of each report id is found with a grouped minimum (a
    partial aggregate, so a heavily re-exported report is collapsed map-side)
    and joined back, rather than a window over all copies of one id.
    """
    order = F.struct("landed_at", "file_name", "line_no")
    valid = parsed.where(F.col("accepted") & F.col("report_id").isNotNull())
    firsts = valid.groupBy("report_id").agg(F.min(order).alias("first"))
    flagged = (valid.join(firsts, on="report_id", how="inner")
               .select("line_id", (order != F.col("first")).alias("reexported")))
    lines = parsed.join(flagged, on="line_id", how="left")
    return (lines.groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("problem") == "blank").alias("blank"),
                 F.count_if(F.col("problem") == "invalid").alias("invalid"),
                 F.count_if(F.coalesce("reexported", F.lit(False))).alias("reexported")))


def _walk(value, prefix: str, out: list) -> None:
    if isinstance(value, dict):
        for key, child in value.items():
            path = f"{prefix}.{key}" if prefix else key
            out.append(path)
            if path == "entries" and isinstance(child, dict):
                _walk(child, "entries[]", out)
            else:
                _walk(child, path, out)
    elif isinstance(value, list):
        for item in value:
            _walk(item, f"{prefix}[]", out)


def key_paths(body: str) -> list:
    """Every object key path in one JSON document, once per occurrence."""
    out: list = []
    try:
        doc = json.loads(body)
    except ValueError:
        return out
    if isinstance(doc, dict):
        _walk(doc, "", out)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def _paths_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(key_paths)


def json_schema_drift(parsed: DataFrame, known=KNOWN_PATHS) -> DataFrame:
    """Key paths in valid report lines that the fixed schema does not read.

    Listing the keys of one document is a small per-line helper (Arrow
    batched); counting runs in Spark with partial aggregation."""
    paths = (parsed.where("accepted")
             .select("line_id", F.explode(_paths_udf(F.col("body"))).alias("path"))
             .where(~F.col("path").isin(*known)))
    per_line = paths.groupBy("path", "line_id").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("path").agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum("n").cast("bigint").alias("occurrences"))
