"""Common inputs of the report jobs, built from one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirestats import schema as S
from wirestats.operators import enrich as E
from wirestats.operators import loads as L
from wirestats.operators import rollup as R
from wirestats.plans.period import REPORT_END, REPORT_START
from wirestats.sources.tables import Tables


class Inputs(Tables):
    """Tables plus the derived frames most reports start from."""

    def __init__(self, spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END):
        super().__init__(spark, tables_dir)
        self.start, self.end = start, end

    def entries(self, all_dates: bool = False, copies: bool = False, fields: tuple[str, ...] = tuple(S.ENTRY_FIELDS)) -> DataFrame:
        """Counted entries: accepted drivers, non-NULL rt, each report once, or
        with ``copies`` as delivered, for results that copies can't change.
        Only the named ``fields`` of entries are read; ``d`` must be one."""
        dedupe = R.as_delivered if copies else R.distinct_reports
        period = (None, None) if all_dates else (self.start, self.end)
        return R.counted_entries(self.reports_with(*fields), self.allowlist, *period, dedupe=dedupe)

    def all_entries(self) -> DataFrame:
        """Every non-NULL entry of every report (each report once), any driver."""
        return R.flatten_entries(R.distinct_reports(self.reports.drop("received_at")))

    def rollup(self, all_dates: bool = False, copies: bool = False) -> DataFrame:
        return R.rollup_entries(self.entries(all_dates, copies))

    def enriched(self) -> DataFrame:
        return E.enrich(self.rollup(), self.allowlist).select(*S.ENRICHED_COLUMNS)

    def latest_history(self) -> DataFrame:
        return L.latest_load_rows(self.history)
