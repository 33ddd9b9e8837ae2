"""Training, evaluation and persistence of the weight-level forest.

The forest grows in Spark jobs over all training rows, one per level of the trees
(``surveylens.operators.forest``); only the trees reach the driver. The scaler is
learned as one aggregation over training rows (population standard deviation, so that
1, 2, 3 scales to -1.22, 0, 1.22) and applied as literal expressions.

A fitted model is a ``ForestBundle``: the scaler statistics, the feature order,
the class labels and the trees, in groups. ``save`` and ``load`` go through Spark's
writers, so the bundle lives in any shared file system.
"""

from __future__ import annotations

import hashlib
import json
import math
import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from surveylens import spec
from surveylens.functions import category_rank, fixed_text
from surveylens.operators.forest import NODE_SCHEMA, Forest, Tree, Walker, bin_edges, grow, matrix, node_table, packed_rows, read_forests
from surveylens.plans.features import KEYS, ScalerStats, features_of, fit_scaler, scaled_columns, with_holdout
from surveylens.plans.reports import overall_means
from surveylens.session import path_exists, shuffles_removed, work_path
from surveylens.sources import survey_responses

#: So many trees are grown at a time, which bounds what a level's job shuffles.
TREES_AT_A_TIME = 100
#: Training rows of one task: at least the first number, as long as there are cores for more tasks, and at most the second.
TASK_ROWS = (20_000, 1_000_000)


@dataclass(frozen=True)
class ForestParams:
    """Forest settings. Depth and bins default to values that fit the survey well."""

    num_trees: int = spec.FOREST_TREES
    seed: int = spec.FOREST_SEED
    features_per_split: str = spec.FOREST_FEATURES_PER_SPLIT
    max_depth: int = 12
    max_bins: int = 128
    min_instances_per_node: int = 1
    fit_partitions: int | None = None

    def key(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    def candidates(self, n_features: int) -> int:
        """How many features are tried per split: a number, a fraction, or one of the names that MLlib knows."""
        named = {"auto": math.sqrt(n_features), "sqrt": math.sqrt(n_features), "log2": math.log2(n_features), "onethird": n_features / 3, "all": n_features}
        text = self.features_per_split
        wanted = named[text.lower()] if text.lower() in named else int(text) if text.isdigit() else float(text) * n_features
        return max(1, min(n_features, math.ceil(wanted)))


@dataclass
class ForestBundle:
    stats: ScalerStats
    feature_order: list[str]
    labels: list[str]
    forests: list[Forest]
    params: ForestParams = field(default_factory=ForestParams)
    path: str | None = None
    pending_save: Future | None = field(default=None, repr=False, compare=False)

    @property
    def trees(self) -> list[Tree]:
        return [tree for forest in self.forests for tree in forest.trees]

    @property
    def n_trees(self) -> int:
        return sum(forest.getNumTrees for forest in self.forests)

    @cached_property
    def shared_walker(self):
        """The trees, sent to each executor once."""
        return SparkSession.active().sparkContext.broadcast(Walker(self.trees, len(self.feature_order)))

    def cut(self, depth: int) -> ForestBundle:
        """The bundle that a fit with ``max_depth`` of ``depth``, at most the present one, gives."""
        return ForestBundle(self.stats, self.feature_order, self.labels, [forest.cut(depth) for forest in self.forests], replace(self.params, max_depth=depth))

    def predict(self, features: DataFrame, output: str = "predicted", confidence: str | None = None) -> DataFrame:
        """Scale and predict; adds ``output`` with the predicted label, and ``confidence`` with its probability."""
        shared, n_trees = self.shared_walker, self.n_trees

        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                votes = shared.value.votes(matrix(batch.column(batch.num_columns - 1)))
                most = votes.argmax(axis=1)
                found = [pa.array(most.astype(np.int32)), pa.array(votes[np.arange(len(votes)), most] / n_trees)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "_label", "_confidence"])

        # Whole batches go through the trees: with a column function, the plans of conditional features take minutes to optimize.
        values = F.array(*scaled_columns(self.stats, self.feature_order).values())
        schema = StructType([*features.schema.fields, StructField("_label", IntegerType()), StructField("_confidence", DoubleType())])
        voted = features.select("*", values.alias("_values")).mapInArrow(vote, schema)
        label = F.get(F.array(*map(F.lit, self.labels)), F.col("_label"))
        sure = [F.col("_confidence").alias(confidence)] if confidence else []
        return voted.select(*features.columns, label.alias(output), *sure)

    def saved_path(self) -> str:
        """The storage folder of this bundle, once its save has finished (raises if it failed)."""
        if self.pending_save is not None:
            self.pending_save.result()
        return self.path

    def save(self, path: str, spark: SparkSession | None = None) -> str:
        """Write trees, scaler statistics and metadata under ``path`` (which must not exist)."""
        spark = spark or SparkSession.getActiveSession()
        spark.createDataFrame(node_table(self.forests), NODE_SCHEMA).write.parquet(f"{path}/trees")
        stats_schema = "feature string, position int, n_values long, mean double, scale double"
        spark.createDataFrame(self.stats.rows(), stats_schema).coalesce(1).write.parquet(f"{path}/scaler")
        meta = {"feature_order": self.feature_order, "labels": self.labels, "params": self.params.__dict__}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.json(
            f"{path}/meta")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ForestBundle":
        rows = sorted(spark.read.parquet(f"{path}/scaler").collect(), key=lambda r: r["position"])
        stats = ScalerStats(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                            tuple(float(r["scale"]) for r in rows), tuple(int(r["n_values"]) for r in rows))
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return ForestBundle(stats, meta["feature_order"], meta["labels"], read_forests(spark.read.parquet(f"{path}/trees")),
                            ForestParams(**meta["params"]), path)


def fit_forest(labelled: DataFrame, params: ForestParams = ForestParams(), keys: list[str] = KEYS) -> ForestBundle:
    """Fit scaler and forest on the training side of ``labelled`` (which carries ``is_test``).

    The bootstrap samples follow from a hash of ``keys``, features and label: the same
    seed and rows give the same trees, however the rows were stored.
    """
    order = list(spec.FEATURE_ORDER)
    # The rows are cleaned and hashed once, for the scaler, the bins and the packed rows alike.
    train = labelled.where(~F.col("is_test")).select(F.xxhash64(*keys, *order, "label").alias("_place"), "label", *order).persist(StorageLevel.MEMORY_AND_DISK)
    packed = None
    try:
        with shuffles_removed(train.sparkSession):
            stats = fit_scaler(train).rounded()
            labels = sorted(r["label"] for r in train.select("label").distinct().collect())
            if not labels:
                raise ValueError("there are no training rows to fit a forest on")
            number = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
            values = F.array(*scaled_columns(stats, order).values())
            edges = bin_edges(train, values, len(order), params.max_bins)
            rows, (fewest, most), cores = max(stats.counts), TASK_ROWS, train.sparkSession.sparkContext.defaultParallelism
            # More tasks than cores come in full rounds, so that no core waits for the last ones.
            tasks = max(min(cores, -(-rows // fewest)), -(-rows // (most * cores)) * cores if rows > most * cores else 1)
            # Trees are grown level by level, each level one pass over the packed rows: keep them cached.
            packed = packed_rows(train, values, number, F.col("_place"), edges, params.fit_partitions or tasks).persist(StorageLevel.MEMORY_AND_DISK)
            packed.count()
            train.unpersist()
            forests = [grow(packed, edges, len(labels), range(first, min(first + TREES_AT_A_TIME, params.num_trees)), params.seed, params.max_depth,
                            params.candidates(len(order)), params.min_instances_per_node) for first in range(0, params.num_trees, TREES_AT_A_TIME)]
    finally:
        for held in (train, packed):
            if held is not None:
                held.unpersist()
    return ForestBundle(stats, order, labels, forests, params)


# ---------------------------------------------------------------- one fit per session and table set

_LOCK = threading.Lock()
_SAVER = ThreadPoolExecutor(max_workers=2, thread_name_prefix="forest-save")
_FITTED: dict[tuple, ForestBundle] = {}


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_holdout(features_of(survey_responses(spark, data_dir)))


def fitted_forest(spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()) -> ForestBundle:
    """The forest of ``data_dir``, fitted once per Spark application and saved to the work folder.

    Later jobs of the same application reuse the fitted bundle; the saved copy
    is what scoring jobs load.
    """
    key = (spark.sparkContext.applicationId, data_dir, params.key())
    with _LOCK:
        if key in _FITTED:
            return _FITTED[key]
        digest = hashlib.sha1(repr(key).encode()).hexdigest()[:16]
        path = work_path(spark, "models", f"forest-{digest}")
        if path_exists(spark, f"{path}/meta"):
            bundle = ForestBundle.load(spark, path)
        else:
            bundle = fit_forest(labelled_features(spark, data_dir), params)
            # Writing the trees runs as its own Spark job on a background thread, next to the
            # evaluation jobs; readers of the saved copy wait for it through ``saved_path``.
            bundle.path = path
            bundle.pending_save = _SAVER.submit(bundle.save, path, spark)
        _FITTED[key] = bundle
        return bundle


def holdout_predictions(spark: SparkSession, data_dir: str, bundle: ForestBundle | None = None) -> DataFrame:
    bundle = bundle or fitted_forest(spark, data_dir)
    test = labelled_features(spark, data_dir).where(F.col("is_test"))
    return bundle.predict(test).select(*KEYS, "label", "predicted",
                                       (F.col("predicted") == F.col("label")).alias("correct"))


# ---------------------------------------------------------------- jobs


def evaluation_numbers(spark: SparkSession, data_dir: str) -> dict:
    """Row counts and holdout accuracy of the fitted forest, as scalars.

    Two aggregations (counts over the features, accuracy over the test
    predictions) each return one row to the driver.
    """
    bundle = fitted_forest(spark, data_dir)
    features = with_holdout_all(spark, data_dir)
    counts = features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("label").isNotNull() & ~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("label").isNotNull() & F.col("is_test")).alias("n_test"),
    ).first().asDict()
    counts["accuracy"] = holdout_predictions(spark, data_dir, bundle).agg(
        F.avg(F.col("correct").cast("double"))).first()[0]
    counts["n_trees"] = bundle.n_trees
    counts["n_features"] = len(bundle.feature_order)
    bundle.saved_path()
    return counts


def with_holdout_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row, labelled or not, with its hash side."""
    from surveylens.operators.split import holdout_flag

    return features_of(survey_responses(spark, data_dir)).withColumn(
        "is_test", holdout_flag(KEYS, spec.SPLIT_SEED, spec.TEST_FRACTION))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the training side and report counts and holdout accuracy.

    Rows without a usable label are left out of both sides and counted.
    """
    e = evaluation_numbers(spark, data_dir)
    return spark.createDataFrame(
        [(e["n_rows"], e["n_unlabelled"], e["n_train"], e["n_test"], e["n_trees"], e["n_features"], e["accuracy"])],
        "n_rows long, n_unlabelled long, n_train long, n_test long, n_trees int, n_features int, accuracy double")


def forest_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree count, feature order, class labels and standardized features of the fitted forest."""
    bundle = fitted_forest(spark, data_dir)
    return spark.createDataFrame(
        [(bundle.n_trees, bundle.feature_order, bundle.labels, list(bundle.stats.features))],
        "n_trees int, feature_names array<string>, classes array<string>, standardized array<string>")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each of the 20 features in the fitted forest, summing to 1.

    Shows how much the model leans on body-mass index, which is itself
    derived from two other features.
    """
    bundle = fitted_forest(spark, data_dir)
    total = sum(np.pad(tree.importances, (0, len(bundle.feature_order) - len(tree.importances))) for tree in bundle.trees)
    rows = [(f, i + 1, float(v)) for i, (f, v) in enumerate(zip(bundle.feature_order, total / (total.sum() or 1.0)))]
    return spark.createDataFrame(rows, "feature string, position int, importance double")


def predict_holdout_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted weight label of every test row."""
    return holdout_predictions(spark, data_dir)


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (true label, predicted label) pair."""
    return (
        holdout_predictions(spark, data_dir).groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("sort_rank_label", category_rank(F.col("label"), spec.MODEL_LEVEL_ORDER))
        .withColumn("sort_rank_predicted", category_rank(F.col("predicted"), spec.MODEL_LEVEL_ORDER))
        .orderBy("sort_rank_label", "sort_rank_predicted")
    )


def accuracy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of each true label among test rows."""
    return (
        holdout_predictions(spark, data_dir).groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("correct")).alias("n_correct"))
        .withColumn("recall", F.col("n_correct") / F.col("n_test"))
        .orderBy(category_rank(F.col("label"), spec.MODEL_LEVEL_ORDER))
    )


def prediction_app_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction app's opening numbers as display text, after one fit."""
    e = evaluation_numbers(spark, data_dir)
    means = overall_means(spark, data_dir)
    return means.select(
        fixed_text(F.col("mean_age"), 0, " anos").alias("age_text"),
        fixed_text(F.col("mean_height"), 2, " m").alias("height_text"),
        fixed_text(F.col("mean_weight"), 1, " kg").alias("weight_text"),
        fixed_text(F.col("mean_bmi"), 1).alias("bmi_text"),
        fixed_text(F.lit(e["accuracy"]).cast("double") * F.lit(100.0), 2, "%").alias("accuracy_text"),
        F.lit(e["n_train"]).cast("bigint").alias("n_train"),
        F.lit(e["n_test"]).cast("bigint").alias("n_test"),
    )
