"""What the text classifiers share: a bounded sample of labelled documents, and scoring of a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class TextModel(Protocol):
    """A fitted model small enough to send to every task."""

    def scores(self, texts: pa.Array) -> np.ndarray: ...


def score_column(spark: SparkSession, model: TextModel, text: Column) -> Column:
    """The model's score of each whole text, in Arrow batches; every row, also a null text, gets one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        for part in parts:
            yield pa.array(fitted.scores(part), pa.float64())

    return score(text)


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[pa.Array], list[tuple[np.ndarray, np.ndarray]]],
                      rows: int, key: str = "doc_id", text: str = "text") -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(label, buckets, counts) of about ``rows`` labelled documents, or of all if there are fewer.

    The sample is every labelled document whose hashed key lies below a threshold,
    so it spreads over the whole table and is the same in each run. The driver
    receives hashed features: a number per bucket and document, and its count unless
    all counts of the document are one.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    share = min(1.0, rows / max(1, known.count()))
    drawn = F.shiftrightunsigned(F.xxhash64("_key"), 11) / float(1 << 53)
    # At most about ``rows`` narrow rows, whatever the size of the table.
    chosen = F.broadcast(known.where(drawn < share))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([None if (c == 1).all() else c for _, c in found], pa.list_(pa.float32()))], ["key", "label", "buckets", "counts"])

    sample = (docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).join(chosen, F.col("_doc") == F.col("_key"))
              .select(F.col("_doc").cast("string"), "_label", "_text")
              .mapInArrow(extract, "key string, label int, buckets array<int>, counts array<float>"))
    # Rows are taken in the order of their keys without a second copy of the table.
    table = sample.toArrow()
    labels, buckets, counts = table["label"].to_pylist(), table["buckets"], table["counts"]

    def row(i: int) -> tuple[int, np.ndarray, np.ndarray]:
        own = np.asarray(buckets[i].values)
        return int(labels[i]), own, np.asarray(counts[i].values) if counts[i].is_valid else np.broadcast_to(np.float32(1), len(own))

    return [row(i) for i in pc.sort_indices(table["key"]).to_pylist()]
