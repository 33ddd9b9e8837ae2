"""Cross-check SQL of the export jobs that need no line parsing, over the landed tables as views."""

from __future__ import annotations

MISSING_EXPORTS_SQL = """
WITH a AS (
  SELECT export_file, arg_min(campaign_id, exported_at) AS campaign_id, min(exported_at) AS exported_at,
    count(*) AS n_announcements
  FROM export_manifest GROUP BY export_file)
SELECT a.* FROM a WHERE NOT EXISTS (SELECT 1 FROM survey_csv_lines l WHERE l.export_file = a.export_file)
"""
