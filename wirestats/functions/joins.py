"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task; above it
# the join falls back to a shuffle join that Spark plans itself.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
