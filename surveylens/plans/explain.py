"""Which answers led to a predicted weight level, from the paths that a request takes through the trees.

Every step down a tree changes the share of the predicted level among the training rows
there; the change is credited to the feature that the step asks about. Averaged over
all trees, the share at the roots plus all credits is the forest's probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators.forest import matrix
from surveylens.plans.features import scaled_columns
from surveylens.plans.model import ForestBundle
from surveylens.plans.requests import encode_requests, validated
from surveylens.plans.scoring import saved_model
from surveylens.sources import score_requests as read_requests


def explanation_column(bundle: ForestBundle, values: Column, label: Column) -> Column:
    """A struct of ``base`` and ``contributions`` for an array of scaled features and a class number."""
    shared = bundle.shared_walker

    @F.arrow_udf("struct<base:double,contributions:array<double>>")
    def explain(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for features, number in parts:
            base, given = shared.value.explain(matrix(features), number.to_numpy(zero_copy_only=False))
            offsets = np.arange(len(given) + 1, dtype=np.int32) * given.shape[1]
            yield pa.StructArray.from_arrays([pa.array(base), pa.ListArray.from_arrays(offsets, given.ravel())], ["base", "contributions"])

    return explain(values, label)


def explain_levels(features: DataFrame, bundle: ForestBundle, key: str) -> DataFrame:
    """One row per row of ``features`` and model feature: the predicted level, its probability and the feature's part in it."""
    order = bundle.feature_order
    scored = bundle.predict(features.select(key, *order), "predicted_level", "probability")
    values = F.array(*scaled_columns(bundle.stats, order).values())
    number = (F.array_position(F.array(*map(F.lit, bundle.labels)), F.col("predicted_level")) - 1).cast("int")
    found = scored.select(key, "predicted_level", "probability", explanation_column(bundle, values, number).alias("_found"))
    parts = found.select(key, "predicted_level", "probability", F.col("_found.base").alias("base"), F.posexplode("_found.contributions").alias("_at", "contribution"))
    return parts.select(key, F.get(F.array(*map(F.lit, order)), F.col("_at")).alias("feature"), (F.col("_at") + 1).alias("position"),
                        "predicted_level", "probability", "base", "contribution")


def explain_request_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each answer of each valid request added to the probability of its predicted level, by the saved model."""
    valid = validated(read_requests(spark, data_dir)).where("is_valid")
    return explain_levels(encode_requests(valid), saved_model(spark, data_dir), "request_id")
