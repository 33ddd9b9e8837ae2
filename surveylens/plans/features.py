"""Model features, holdout split and scaler statistics.

The split is a hash of each row's key, so it needs no shuffle and does not
depend on partitioning. Scaler statistics are one aggregation over training
rows; only their eleven means and scales reach the driver, where they become
literals of the scaling projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.functions import recode_or_null
from surveylens.operators.ranking import global_rank
from surveylens.operators.split import holdout_flag
from surveylens.plans.cleaning import FEATURE_COLUMNS, clean_for_model
from surveylens.sources import survey_responses

KEYS = spec.SURVEY_KEY_COLUMNS


def features_of(raw: DataFrame) -> DataFrame:
    """Keys, the 20 unscaled features and the label of every survey row."""
    return clean_for_model(raw, carry=KEYS)


def with_holdout(features: DataFrame, seed: int = spec.SPLIT_SEED,
                 fraction: float = spec.TEST_FRACTION) -> DataFrame:
    """Labelled rows only, with ``is_test`` from a hash of the row key."""
    return features.where(F.col("label").isNotNull()).withColumn(
        "is_test", holdout_flag(KEYS, seed, fraction))


@dataclass(frozen=True)
class ScalerStats:
    """Centre and scale of each standardized feature, learned from training rows."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]
    counts: tuple[int, ...]

    def rounded(self) -> ScalerStats:
        """The same to nine digits, which do not depend on the order in which the rows were added up."""
        def short(values: tuple) -> tuple:
            return tuple(v if v is None else float(f"{v:.9g}") for v in values)

        return ScalerStats(self.features, short(self.means), short(self.scales), self.counts)

    def rows(self) -> list[tuple]:
        return [(f, i + 1, n, m, s) for i, (f, m, s, n) in
                enumerate(zip(self.features, self.means, self.scales, self.counts))]


def scaler_stats_frame(train: DataFrame, features: list[str] = spec.STANDARDIZED_FEATURES) -> DataFrame:
    """One row per feature: position, non-null count, mean and population standard deviation.

    The scale is 1 when the deviation is 0 or undefined, so a constant
    column scales to 0 instead of failing.
    """
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"{f}__n"), F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__sd")]
    wide = train.agg(*aggs)
    stacked = ", ".join(f"'{f}', {i + 1}, `{f}__n`, `{f}__mean`, `{f}__sd`" for i, f in enumerate(features))
    return (
        wide.selectExpr(f"stack({len(features)}, {stacked}) as (feature, position, n_values, mean, sd)")
        .select(
            "feature", F.col("position").cast("int").alias("position"), "n_values", "mean",
            F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
        )
    )


def fit_scaler(train: DataFrame, features: list[str] = spec.STANDARDIZED_FEATURES) -> ScalerStats:
    rows = sorted(scaler_stats_frame(train, features).collect(), key=lambda r: r["position"])
    return ScalerStats(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                       tuple(float(r["scale"]) for r in rows), tuple(int(r["n_values"]) for r in rows))


def scaled_columns(stats: ScalerStats, feature_order: list[str] = FEATURE_COLUMNS) -> dict[str, Column]:
    """Each feature as the model sees it: the stats' features standardized, the rest passed, then missing ones filled with 0.

    Filling after scaling means a missing standardized feature takes the
    training mean, and a missing flag reads as 0. All features become doubles.
    """
    scaled = {}
    for f, m, s in zip(stats.features, stats.means, stats.scales):
        centre = F.lit(m if m is not None else 0.0)
        scaled[f] = (F.col(f).cast("double") - centre) / F.lit(s)
    return {f: F.coalesce(scaled.get(f, F.col(f).cast("double")), F.lit(0.0)).alias(f) for f in feature_order}


def apply_scaler(df: DataFrame, stats: ScalerStats, feature_order: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``df`` with its features replaced by their ``scaled_columns``, after all other columns."""
    exprs = scaled_columns(stats, feature_order)
    others = [c for c in df.columns if c not in exprs]
    return df.select(*[F.col(c) for c in others], *[exprs[f] for f in feature_order])


# ---------------------------------------------------------------- jobs


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 unscaled model features and the label of every survey row."""
    return features_of(survey_responses(spark, data_dir))


def one_hot(rows: DataFrame, column: str, learned: DataFrame, prefix: str) -> DataFrame:
    """One-hot encode ``column`` with the distinct non-null values of ``learned`` (one column of the same name).

    The first category in byte order is the baseline and has no dummy. Adds
    ``is_known``, ``dummy`` (the one dummy that is 1; null for the baseline, unknown
    values and null) and ``n_dummies``. The vocabulary may hold free text, so it is
    joined, and a row's encoding does not depend on other rows.
    """
    categories = learned.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_category")).agg(F.lit(True).alias("_known"))
    size, baseline = categories.agg(F.count(F.lit(1)), F.min("_category")).first()
    known = F.coalesce("_known", F.lit(False))
    named = F.when(known & (F.col("_category") != F.lit(baseline)), F.concat(F.lit(prefix), F.col("_category")))
    return (rows.join(categories, F.col(column) == F.col("_category"), "left")
            .withColumns({"is_known": known, "dummy": named, "n_dummies": F.lit(max(0, size - 1)).cast("int")})
            .drop("_category", "_known"))


def transport_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport categories present in the survey, in byte order; the first is the baseline."""
    counts = (
        survey_responses(spark, data_dir).where(F.col("MTRANS").isNotNull())
        .groupBy(F.col("MTRANS").alias("category")).agg(F.count(F.lit(1)).alias("n_rows"))
    )
    ranked = global_rank(counts, "category", "position")
    return ranked.select("category", F.col("position").cast("int").alias("position"), (F.col("position") == 1).alias("is_baseline"), "n_rows")


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test or training side of every labelled survey row, about 80/20, repeatably."""
    return with_holdout(feature_table(spark, data_dir)).select(*KEYS, "is_test")


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_holdout(feature_table(spark, data_dir)).where(~F.col("is_test"))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale of the eleven standardized features, from training rows only."""
    return scaler_stats_frame(_train_rows(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized and zero-filled features of every labelled row, both sides."""
    labelled = with_holdout(feature_table(spark, data_dir))
    stats = fit_scaler(labelled.where(~F.col("is_test")))
    return apply_scaler(labelled, stats).select(*KEYS, "is_test", *FEATURE_COLUMNS, "label")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per weight label on each side of the split."""
    labelled = with_holdout(feature_table(spark, data_dir)).select("label", "is_test")
    counts = labelled.groupBy("label", "is_test").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn(
        "share_of_label", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("label"))
    ).orderBy("label", "is_test")


def unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows without a usable weight label, by raw value (null included)."""
    raw = survey_responses(spark, data_dir)
    return (
        raw.where(recode_or_null(spec.MODEL_LEVEL_LABELS, "Obesity").isNull())
        .groupBy(F.col("Obesity").alias("raw_level")).agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), "raw_level")
    )
