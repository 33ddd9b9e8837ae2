"""Ingest of CSV survey exports from their raw lines.

Exports arrive as files whose headers may reorder the 17 survey columns, add
an ``id`` column, start with a byte-order mark or end lines with a carriage
return. Spark's CSV reader applies one schema to all files, so the ingest
splits lines itself with built-in expressions:

* a regular expression takes each field, quoted (doubled quotes inside, commas
  allowed) or not; quotes are then removed and doubled quotes undone;
* each file's header (line 1) is joined to its data lines by ``export_file``,
  and every survey column is taken from its position in that header;
* a data line whose field count differs from its header's is quarantined with
  its file and line number; blank lines are skipped;
* missing-value tokens become null and the eight numeric answers are cast to
  double (non-numeric text gives null).

Everything stays in JVM expressions and one join of lines to headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.functions.numeric import number_or_null
from surveylens.plans.features import one_hot
from surveylens.session import work_path
from surveylens.sources import export_manifest, survey_csv_lines, survey_responses

# One field: a double-quoted run (with "" for a quote) or any text without a comma, matched
# possessively (no backtracking into long fields),
# preceded by the line start or a comma and followed by a comma or the line end.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)(?=,|\z)'

INGEST_COLUMNS = ["export_file", "line_no"] + spec.SURVEY_ANSWER_COLUMNS


def fields_of(line: Column) -> Column:
    """Array of the line's fields: quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f))


def _clean_line(line: Column, line_no: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


@dataclass
class IngestResult:
    survey: DataFrame        # typed survey rows
    quarantine: DataFrame    # lines not loaded, with reason
    missing: DataFrame       # announced files with no lines
    parsed: DataFrame        # data lines joined to their headers, shared by the first two


def announced_files(manifest: DataFrame) -> DataFrame:
    """Distinct announced files with their first announcement and announcement count."""
    first = F.min(F.struct("exported_at", "campaign_id"))
    return manifest.groupBy("export_file").agg(first.alias("_first"), F.count(F.lit(1)).alias("n_announcements")) \
        .select("export_file", F.col("_first.campaign_id").alias("campaign_id"),
                F.col("_first.exported_at").alias("exported_at"), "n_announcements")


def parse_exports(manifest: DataFrame, lines: DataFrame, earlier_headers: DataFrame | None = None) -> IngestResult:
    """Parse the lines of announced files into the typed survey, quarantine and missing-file tables.

    Data lines of a file without a usable header are quarantined with the reason
    ``bad_header``. ``earlier_headers`` holds header lines that an earlier call
    already reported on; they only serve to read the data lines given now.
    """
    files = announced_files(manifest)
    fresh = lines.withColumn("fresh", F.lit(True))
    if earlier_headers is not None:
        fresh = fresh.unionByName(earlier_headers.withColumn("fresh", F.lit(False)))
    announced = fresh.join(files.select("export_file"), "export_file", "left_semi")
    parsed = announced.select(
        "export_file", "line_no", "fresh", fields_of(_clean_line(F.col("line"), F.col("line_no"))).alias("fields"),
        (~F.col("line").rlike(r"\S")).alias("blank"))
    headers = parsed.where(F.col("line_no") == 1).select(
        "export_file", F.col("fresh").alias("new_header"), F.col("fields").alias("header"),
        F.forall(F.array(*[F.lit(c) for c in spec.SURVEY_ANSWER_COLUMNS]),
                 lambda c: F.array_contains(F.col("fields"), c)).alias("header_ok"))
    data = parsed.where((F.col("line_no") > 1) & ~F.col("blank")).join(headers, "export_file", "left")
    usable = F.coalesce("header_ok", F.lit(False))
    n_fields, n_header = F.size("fields"), F.size("header")
    # Written as a difference so the optimizer keeps export_file as the only join key.
    fits = usable & ((n_fields - n_header) == 0)
    values = []
    for c in spec.SURVEY_ANSWER_COLUMNS:
        v = F.element_at(F.col("fields"), F.array_position(F.col("header"), c).cast("int"))
        v = F.when(v.isin(*spec.MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)
        if c in spec.SURVEY_NUMERIC_COLUMNS:
            v = number_or_null(v)
        values.append(v.alias(c))
    survey = data.where(fits).select("export_file", "line_no", *values)
    bad_lines = data.where(~fits).select(
        "export_file", "line_no",
        F.when(~usable, F.lit("bad_header")).when(n_fields < n_header, F.lit("too_few_fields")).otherwise(F.lit("too_many_fields")).alias("reason"),
        n_fields.cast("int").alias("n_fields"))
    bad_headers = headers.where(~F.col("header_ok") & F.col("new_header")).select(
        "export_file", F.lit(1).cast("bigint").alias("line_no"), F.lit("bad_header").alias("reason"),
        F.size("header").cast("int").alias("n_fields"))
    missing = files.join(lines.select("export_file").distinct(), "export_file", "left_anti")
    return IngestResult(survey, bad_lines.unionByName(bad_headers), missing, data)


def write_ingest(result: IngestResult, out_dir: str) -> dict[str, str]:
    """Write the survey, quarantine and missing-file tables under ``out_dir``."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("survey", "quarantine", "missing_exports")}
    # The split lines feed both the survey and the quarantine: parse them once.
    parsed = result.parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result.survey.write.parquet(paths["survey"])
        result.quarantine.write.parquet(paths["quarantine"])
    finally:
        parsed.unpersist()
    result.missing.write.parquet(paths["missing_exports"])
    return paths


# ---------------------------------------------------------------- jobs


def _parse(spark: SparkSession, data_dir: str) -> IngestResult:
    return parse_exports(export_manifest(spark, data_dir), survey_csv_lines(spark, data_dir))


def ingest_survey_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every announced export into one typed survey table, setting bad lines aside."""
    paths = write_ingest(_parse(spark, data_dir), work_path(spark, "tables", "ingest", unique=True))
    return spark.read.parquet(paths["survey"]).select(*INGEST_COLUMNS)


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the ingest cannot load, with the reason."""
    return _parse(spark, data_dir).quarantine


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced export files that never arrived."""
    return _parse(spark, data_dir).missing


def encode_exported_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport answers of exported rows, one-hot encoded with the categories learned from the stored survey."""
    exported = _parse(spark, data_dir).survey.select("export_file", "line_no", F.col("MTRANS"))
    encoded = one_hot(exported, "MTRANS", survey_responses(spark, data_dir).select("MTRANS"), "Transporte_")
    return encoded.select("export_file", "line_no", F.col("MTRANS").alias("transport"), "is_known", "dummy", "n_dummies")
