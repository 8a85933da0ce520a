"""wirestats: daily analytics over database-client handshake telemetry on Spark.

Client libraries report their handshake metadata (driver, OS, platform text)
in nested reports.  This package turns those reports into a daily table of
connection counts, enriches it with language and framework versions parsed
from the platform text, loads it into a date-partitioned table, and offers
quality, usage and trend reports over the raw and loaded data.

Every job is a chain of DataFrame operations, so Catalyst plans it and the
work is spread over the cluster; nothing is collected to the Spark driver
except bounded scalars (a high-water mark, k cluster centres).
"""

__all__ = ["schema"]
