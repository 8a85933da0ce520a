"""Platform enrichment of rollup rows.

Enrichment runs after the rollup, because the driver name and the platform
text are group keys: each distinct string is parsed once per rollup row
rather than once per raw entry.  The driver's rule family comes from the
allowlist through a broadcast join of that small table, so the whole step is
map-side with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.functions.platform import platform_columns


def rules(allowlist: DataFrame) -> DataFrame:
    return allowlist.select(F.col("driver_name").alias("__d"), F.col("rule").alias("__rule"))


def enrich(rows: DataFrame, allowlist: DataFrame, d: str = "d", p: str = "p") -> DataFrame:
    """Append lver, lver_java, lver_scala, fr, fr_name, fr_version and
    parse_status computed from columns ``d`` and ``p``.

    Every input row is kept exactly once; bad or missing text never fails.
    """
    joined = rows.join(rules(allowlist), F.col(d) == F.col("__d"), "left")
    return (joined.withColumns(platform_columns(F.col("__rule"), F.col(p)))
            .drop("__d", "__rule"))


def enrich_pairs(rollup: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Distinct (d, p) pairs of ``rollup`` with their parsed fields."""
    return enrich(rollup.select("d", "p").distinct(), allowlist)
