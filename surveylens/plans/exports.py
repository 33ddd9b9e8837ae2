"""Jobs that start from the announced CSV exports: dashboard, model and an account of every file.

Each first loads the exports into the typed survey table and writes it, with the
quarantined lines and the missing files beside it, and then works on that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.operators.split import holdout_flag
from surveylens.plans.cleaning import clean_for_model, clean_for_reports
from surveylens.plans.ingest import parse_exports, write_ingest
from surveylens.plans.model import fit_forest
from surveylens.plans.reports import panel_text, write_dashboard
from surveylens.session import work_path
from surveylens.sources import export_manifest, survey_csv_lines

LINE_KEYS = ["export_file", "line_no"]


def _load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The typed survey table of all announced exports, written under ``out_dir`` and read back."""
    parsed = parse_exports(export_manifest(spark, data_dir), survey_csv_lines(spark, data_dir))
    return spark.read.parquet(write_ingest(parsed, out_dir)["survey"])


def dashboard_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard panel of the exported answers, as numbers and as the text the page shows."""
    out = work_path(spark, "tables", "export_dashboard", unique=True)
    survey = _load(spark, data_dir, f"{out}/ingest")
    paths = write_dashboard(clean_for_reports(survey, carry=LINE_KEYS), f"{out}/dashboard")
    return panel_text(spark.read.parquet(paths["panels"]))


def split_by_answers(survey: DataFrame) -> DataFrame:
    """Add ``is_test`` from a hash of the 17 answers, so that equal rows share a side whichever file they came from."""
    answers = {f"_{c}": F.col(c) + F.lit(0.0) if c in spec.SURVEY_NUMERIC_COLUMNS else F.col(c) for c in spec.SURVEY_ANSWER_COLUMNS}
    flagged = survey.withColumns(answers).withColumn("is_test", holdout_flag(list(answers), spec.SPLIT_SEED, spec.TEST_FRACTION))
    return flagged.drop(*answers)


def train_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest on the exported answers and report row counts and holdout accuracy.

    Rows without a usable label are left out of both sides and counted.
    """
    out = work_path(spark, "models", "from_exports", unique=True)
    survey = split_by_answers(_load(spark, data_dir, f"{out}/ingest"))
    features = clean_for_model(survey, carry=[*LINE_KEYS, "is_test"])
    labelled = features.where(F.col("label").isNotNull())
    bundle = fit_forest(labelled, keys=LINE_KEYS)
    bundle.save(f"{out}/forest", spark)
    has_label = F.col("label").isNotNull()
    counts = features.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~has_label).alias("n_unlabelled"),
        F.count_if(has_label & ~F.col("is_test")).alias("n_train"), F.count_if(has_label & F.col("is_test")).alias("n_test"))
    accuracy = bundle.predict(labelled.where("is_test")).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    return counts.select(
        "n_rows", "n_unlabelled", "n_train", "n_test", F.lit(bundle.n_trees).alias("n_trees"),
        F.lit(len(bundle.feature_order)).alias("n_features"), F.lit(accuracy).cast("double").alias("accuracy"))


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: whether it was announced and arrived, and how many of its data lines were loaded.

    Announcements, lines and loaded rows are counted in one aggregation, so a
    file with very many lines reaches the shuffle as one row per task.
    """
    loaded = _load(spark, data_dir, work_path(spark, "tables", "ingest", unique=True))
    announcement = F.struct("exported_at", "campaign_id")
    nothing = F.lit(None).cast("struct<exported_at:timestamp,campaign_id:bigint>")
    none = F.lit(0)
    has_text = (F.col("line_no") > 1) & F.col("line").rlike(r"\S")

    def seen(rows: DataFrame, announced: Column = nothing, line: Column = none, data: Column = none, row: Column = none) -> DataFrame:
        return rows.select("export_file", announced.alias("announcement"), line.alias("line"), data.alias("data"), row.alias("loaded"))

    events = (seen(export_manifest(spark, data_dir), announced=announcement)
              .unionByName(seen(survey_csv_lines(spark, data_dir), line=F.lit(1), data=F.coalesce(has_text, F.lit(False)).cast("int")))
              .unionByName(seen(loaded, row=F.lit(1))))
    counted = events.groupBy("export_file").agg(
        F.min("announcement").alias("first"), F.max("line").alias("line"), F.sum("data").alias("n_data_lines"), F.sum("loaded").alias("n_loaded"))
    return counted.select(
        "export_file", F.col("first").isNotNull().alias("announced"), F.col("first.campaign_id").alias("campaign_id"),
        (F.col("line") == 1).alias("arrived"), "n_data_lines", "n_loaded", (F.col("n_data_lines") - F.col("n_loaded")).alias("n_not_loaded"))
