"""Readers of the survey tables and of raw CSV exports."""

from surveylens.sources.tables import (
    read_table, survey_responses, score_requests, survey_csv_lines, export_manifest,
    read_survey_csv,
)

__all__ = [
    "read_table", "survey_responses", "survey_csv_lines", "export_manifest",
    "read_survey_csv",
]
