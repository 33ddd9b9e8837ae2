"""Scans of the landed tables.

Each reader checks that the columns its jobs bind by name are present, then
returns the lazy scan; Catalyst prunes the columns a job does not use and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.functions.numeric import number_or_null
from surveylens.session import path_exists

REQUEST_COLUMNS = ["request_id", "requested_at", "received_at", "channel"] + [
    name for name, _ in spec.REQUEST_FIELDS
]


class MissingColumnsError(ValueError):
    """A table lacks columns a job binds by name."""


def _require(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``base_dir`` (a file ``name.parquet`` or a folder)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def survey_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "survey_responses")
    return _require(df, spec.SURVEY_META_COLUMNS + spec.SURVEY_ANSWER_COLUMNS, "survey_responses")


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _require(read_table(spark, base_dir, "score_requests"), REQUEST_COLUMNS, "score_requests")


def survey_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "survey_csv_lines")
    return _require(df, ["export_file", "line_no", "line"], "survey_csv_lines")


def export_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "export_manifest")
    return _require(df, ["export_file", "campaign_id", "exported_at", "exporter_version"],
                    "export_manifest")


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read survey CSV files with a header, binding the 17 answer columns by name.

    Every field is read as text first, because a declared schema binds by
    position. The missing-value tokens of the exports become null, and the
    eight numeric answers are cast to double (non-numeric text gives null).
    Extra columns, such as an ``id``, are carried along. A path with no files
    raises an error that names it.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no survey CSV at {path}")
    raw = (
        spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
        .option("enforceSchema", False).csv(path)
    )
    cleaned = raw.toDF(*[c.strip().lstrip("\ufeff") for c in raw.columns])
    _require(cleaned, spec.SURVEY_ANSWER_COLUMNS, f"CSV at {path}")
    tokens = F.array(*[F.lit(t) for t in spec.MISSING_TOKENS])
    out = []
    for c in cleaned.columns:
        value = F.when(F.array_contains(tokens, F.col(c)), F.lit(None)).otherwise(F.col(c))
        if c in spec.SURVEY_NUMERIC_COLUMNS:
            value = number_or_null(value)
        out.append(value.alias(c))
    return cleaned.select(*out)
