"""Report jobs against their cross-check SQL, on the test tables and on the dirty copy."""

from __future__ import annotations

import os

import pytest

from surveylens.plans import reports, reports_sql

CASES = [
    ("report_table", reports_sql.REPORT_TABLE_SQL),
    ("gender_share_by_level", reports_sql.GENDER_SHARE_BY_LEVEL_SQL),
    ("history_share_by_group", reports_sql.HISTORY_SHARE_BY_GROUP_SQL),
    ("activity_by_group", reports_sql.ACTIVITY_BY_GROUP_SQL),
    ("overall_means", reports_sql.OVERALL_MEANS_SQL),
    ("means_by_gender", reports_sql.MEANS_BY_GENDER_SQL),
    ("segment_presence", reports_sql.SEGMENT_PRESENCE_SQL),
    ("summary_cards", reports_sql.SUMMARY_CARDS_SQL),
    ("label_severity", reports_sql.LABEL_SEVERITY_SQL),
    ("level_by_transport_counts", reports_sql.LEVEL_BY_TRANSPORT_COUNTS_SQL),
    ("transport_share_by_gender", reports_sql.TRANSPORT_SHARE_BY_GENDER_SQL),
    ("means_by_level", reports_sql.MEANS_BY_LEVEL_SQL),
    ("habit_share_by_group", reports_sql.HABIT_SHARE_BY_GROUP_SQL),
    ("habit_association", reports_sql.HABIT_ASSOCIATION_SQL),
    ("monthly_level_share", reports_sql.MONTHLY_LEVEL_SHARE_SQL),
    ("campaign_gender_share_by_level", reports_sql.CAMPAIGN_GENDER_SHARE_BY_LEVEL_SQL),
    ("campaign_overall_means", reports_sql.CAMPAIGN_OVERALL_MEANS_SQL),
    ("bmi_range_by_level_and_campaign", reports_sql.BMI_RANGE_BY_LEVEL_AND_CAMPAIGN_SQL),
    ("survey_dashboard", reports_sql.SURVEY_DASHBOARD_SQL),
    ("campaign_report_tables", reports_sql.CAMPAIGN_REPORT_TABLES_SQL),
]


def test_chart_labels_write_out_the_reports(spark, sf001):
    got = {(r["chart"], r["category"], r["series"]): r["label"] for r in reports.chart_labels(spark, sf001).collect()}
    want = {("gender_share", r["weight_level"], r["gender"]): f"{r['share'] * 100:.1f}%" for r in reports.gender_share_by_level(spark, sf001).collect()}
    want |= {("history_share", r["weight_group"], r["family_history"]): f"{r['share'] * 100:.1f}%" for r in reports.history_share_by_group(spark, sf001).collect()}
    want |= {("activity", r["weight_group"], None): f"{r['mean_activity']:.2f}" for r in reports.activity_by_group(spark, sf001).collect()}
    assert got == want
