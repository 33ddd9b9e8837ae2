"""Physical plan checks: built-in expressions only, windows over aggregates, pruned scans."""

from __future__ import annotations

import pytest

from surveylens.plans import features, reports
from surveylens.plans.cleaning import clean_for_reports
from surveylens.session import partitions_for
from surveylens.sources import survey_responses


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.gender_share_by_level, reports.history_share_by_group,
                                 reports.level_by_transport_counts, reports.habit_share_by_group])
def test_share_window_sits_on_an_aggregate(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window [")
    assert "Aggregate [" in plan[window_at:]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.gender_share_by_level(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Gender" in scan and "Obesity" in scan and "Weight" not in scan and "MTRANS" not in scan


def test_dashboard_reads_its_report_once(spark, sf001):
    report = clean_for_reports(survey_responses(spark, sf001))
    assert _plan(reports.panel_cells(report)).count("FileScan parquet") == 1
    assert _plan(reports.segment_means(report)).count("FileScan parquet") == 1


def test_partitions_follow_the_rows(spark):
    assert partitions_for(spark, 10) == 8 and partitions_for(spark, 100_000_001) == 101
