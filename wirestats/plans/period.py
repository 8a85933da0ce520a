"""Default periods of the runnable jobs.

The report tables hold one main report month and loaded history before it;
jobs default to that month and can be given any other range.
"""

REPORT_START = "2024-03-01"
REPORT_END = "2024-04-01"

# The first Monday of the month.
FIRST_WEEK = "2024-03-04"

# The first scheduled daily load of the month: it loads the month's first day.
FIRST_RUN = "2024-03-02"

# A two-day load window inside the report month.
WINDOW_START = "2024-03-10"
WINDOW_END = "2024-03-12"

# The first half of the report month as YYYYMMDD text, for backfills.
BACKFILL_START = "20240301"
BACKFILL_END = "20240315"

# Windows that overlap the end of the loaded history and the report month.
OVERWRITE_START = "2024-02-22"
OVERWRITE_END = "2024-03-03"
APPEND_START = "2024-02-28"
APPEND_END = "2024-03-02"
