"""Forest training, evaluation, reload and scoring on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.plans import features, model


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_train_and_evaluate(spark, data_dir):
    row = model.train_and_evaluate(spark, data_dir).first()
    assert row["n_trees"] == 100 and row["n_features"] == 20
    assert row["n_train"] + row["n_test"] + row["n_unlabelled"] == row["n_rows"]
    assert row["accuracy"] >= 0.90


def test_summary_and_recall(spark, data_dir):
    s = model.forest_model_summary(spark, data_dir).first()
    assert s["feature_names"] == spec.FEATURE_ORDER and s["classes"] == sorted(spec.MODEL_LEVEL_ORDER)
    assert s["standardized"] == spec.STANDARDIZED_FEATURES
    recall = model.accuracy_by_level(spark, data_dir).collect()
    assert all(r["recall"] >= 0.75 for r in recall)
    acc = model.train_and_evaluate(spark, data_dir).first()["accuracy"]
    assert sum(r["n_correct"] for r in recall) / sum(r["n_test"] for r in recall) == pytest.approx(acc)


def test_refit_gives_same_predictions_in_any_file_layout(spark, data_dir):
    labelled = model.labelled_features(spark, data_dir)
    params = model.ForestParams(num_trees=10, max_depth=8)
    test = labelled.where("is_test")
    a = model.fit_forest(labelled, params).predict(test).select("response_id", "revision", "predicted")
    b = model.fit_forest(labelled.repartition(3), params).predict(test).select("response_id", "revision", "predicted")
    assert a.exceptAll(b).count() == 0
    assert model.fit_forest(labelled.coalesce(1), params).predict(test).select(a.columns).exceptAll(a).count() == 0


def test_trees_do_not_follow_the_shuffle_setting_and_grow_in_groups(spark, data_dir, monkeypatch):
    monkeypatch.setattr(model, "TREES_AT_A_TIME", 4)
    labelled = model.labelled_features(spark, data_dir)
    params, before, found = model.ForestParams(num_trees=10, max_depth=6), spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (3, 20):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            bundle = model.fit_forest(labelled, params)
            assert bundle.n_trees == 10 and [f.getNumTrees for f in bundle.forests] == [4, 4, 2]
            found.append([tree.toDebugString.split("\n", 1)[1] for forest in bundle.forests for tree in forest.trees])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(set(found[0])) == 10


def test_a_forest_cut_off_is_the_one_of_that_depth(spark, data_dir):
    labelled = model.labelled_features(spark, data_dir)
    deep, shallow = (model.fit_forest(labelled, model.ForestParams(num_trees=5, max_depth=depth)) for depth in (7, 3))
    found = [[tree.toDebugString for tree in bundle.trees] for bundle in (deep.cut(3), shallow)]
    assert found[0] == found[1] and max(int(tree.depth.max()) for tree in deep.trees) == 7


def test_a_sheet_delivered_very_often_is_drawn_as_often(spark):
    """Made-up rows: 3,000 copies of one sheet and 3,000 different ones, which its age tells apart."""
    columns = {c: F.lit(0.0) for c in spec.FEATURE_ORDER}
    rows = spark.range(6000).select(F.greatest(F.col("id") - 2999, F.lit(0)).alias("response_id"), F.lit(1).alias("revision"), F.lit(False).alias("is_test")).select(
        "*", *[(F.when(F.col("response_id") == 0, 20.0).otherwise(40.0) if c == "age" else v).alias(c) for c, v in columns.items()],
        F.when(F.col("response_id") == 0, "a").otherwise("b").alias("label"))
    bundle = model.fit_forest(rows, model.ForestParams(num_trees=8, max_depth=2, features_per_split="all"))
    drawn = [tree.counts[0] for tree in bundle.trees]
    assert all(abs(n - 3000) < 300 for counts in drawn for n in counts) and len({tuple(counts) for counts in drawn}) == 8
    assert bundle.predict(rows).where("predicted <> label").count() == 0


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_a_fit_reads_its_rows_once_and_levels_leave_no_shuffle_files(spark, data_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    labelled = model.labelled_features(spark, data_dir).where("not is_test").limit(2000).localCheckpoint()
    before, setting = _shuffle_files(spark), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    asked = spark.conf.get(setting, None)
    model.fit_forest(labelled.mapInArrow(counted, labelled.schema), model.ForestParams(num_trees=3, max_depth=3))
    assert read.value == 2000
    # Those of the rows that the fit keeps may stay: they belong to two shuffles at most.
    assert len({name.split("_")[1] for name in _shuffle_files(spark) - before}) <= 2
    assert spark.conf.get(setting, None) == asked


def test_feature_importance_covers_all_features(spark, data_dir):
    rows = model.forest_feature_importance(spark, data_dir).collect()
    assert [r["feature"] for r in rows] == spec.FEATURE_ORDER
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert max(rows, key=lambda r: r["importance"])["feature"] in ("bmi", "weight")


def test_holdout_reports_agree_with_the_split(spark, data_dir):
    predicted = model.predict_holdout_levels(spark, data_dir)
    split = features.split_class_balance(spark, data_dir).where("is_test").collect()
    matrix = model.holdout_confusion_matrix(spark, data_dir).collect()
    per_label = {r["label"]: sum(m["n_rows"] for m in matrix if m["label"] == r["label"]) for r in split}
    assert per_label == {r["label"]: r["n_rows"] for r in split}
    right = sum(m["n_rows"] for m in matrix if m["label"] == m["predicted"])
    assert right == predicted.where("label = predicted").count() == predicted.where("correct").count()
    shown = model.prediction_app_startup(spark, data_dir).first()
    assert shown["accuracy_text"] == f"{100 * right / sum(per_label.values()):.2f}%" and shown["n_test"] == sum(per_label.values())
