"""How people who request predictions compare with the survey: who is unlike anyone in it, and what it says about them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.functions import category_rank
from surveylens.plans.cleaning import clean_for_reports
from surveylens.plans.features import feature_table
from surveylens.plans.requests import request_features, validated
from surveylens.sources import score_requests as read_requests
from surveylens.sources import survey_responses

MEASURES = [name for name, _, _ in spec.FORM_LIMITS]
#: A request is unfamiliar if fewer than this share of the survey lies farther out.
RARE = 0.001
_BINS = 1000

QUESTIONS = {
    "gender": spec.GENDER_LABELS, "family_history": spec.YES_NO_LABELS, "high_calorie_food": spec.YES_NO_LABELS, "snacking": spec.FREQUENCY_LABELS,
    "smoker": spec.YES_NO_LABELS, "tracks_calories": spec.YES_NO_LABELS, "alcohol": spec.FREQUENCY_LABELS, "transport": spec.TRANSPORT_LABELS}


def mahalanobis(base: DataFrame, columns: list[str]) -> Column | None:
    """The distance from the mean of ``base`` in units of its covariance, as an expression; None if that has no inverse."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    values = [F.col(c).cast("double") for c in columns]
    row = base.agg(*[F.avg(v) for v in values], *[F.covar_pop(values[i], values[j]) for i, j in pairs]).first()
    if row[0] is None:
        return None
    mean, covariance = row[:len(columns)], np.zeros((len(columns), len(columns)))
    for (i, j), c in zip(pairs, row[len(columns):]):
        covariance[i, j] = covariance[j, i] = c
    scale = np.sqrt(np.diag(covariance))
    if not scale.all() or np.linalg.matrix_rank(covariance / np.outer(scale, scale), tol=1e-9) < len(columns):
        return None
    # With the covariance as L times its transpose, the distance is the length of the solution of L z = x - mean.
    inverse = np.linalg.inv(np.linalg.cholesky(covariance))
    parts = [sum(((values[j] - float(mean[j])) * float(inverse[i, j]) for j in range(i + 1)), F.lit(0.0)) for i in range(len(columns))]
    return F.sqrt(sum((p * p for p in parts), F.lit(0.0)))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of ``column``: its range is narrowed by counts until few values are left."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        inside = rows.where(F.col(column).between(low, high))
        width = (high - low) / _BINS
        if width <= 1e-12 * max(1.0, abs(high)):
            return high
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1))
        # One row per bin.
        bins = sorted(inside.groupBy(place.alias("bin")).agg(F.count(F.lit(1)), F.min(column), F.max(column)).collect(), reverse=True)
        for _, n, least, most in bins:
            if k <= n:
                break
            k -= n
        if n <= _BINS:
            return sorted((r[0] for r in inside.where(F.col(column).between(least, most)).select(column).collect()), reverse=True)[k - 1]
        low, high = least, most


def unfamiliar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each valid request lies from the surveyed people, and whether hardly anyone lies farther out.

    The survey side is its labelled rows with all measures within the form's limits.
    Both results are null if the measures of the survey leave no distance defined.
    """
    within = F.lit(True)
    for name, low, high in spec.FORM_LIMITS:
        within = within & F.col(name).isNotNull() & F.col(name).between(low, high)
    base = feature_table(spark, data_dir).where(F.col("label").isNotNull() & within).select(*MEASURES)
    requests = request_features(spark, data_dir)
    distance = mahalanobis(base, MEASURES)
    if distance is None:
        return requests.select("request_id", F.lit(None).cast("double").alias("distance"), F.lit(None).cast("boolean").alias("is_unfamiliar"))
    known = base.select(distance.alias("distance")).persist()
    try:
        limit = kth_largest(known, "distance", math.ceil(RARE * known.count()))
    finally:
        known.unpersist()
    return requests.select("request_id", distance.alias("distance")).withColumn("is_unfamiliar", F.col("distance") >= limit)


def rake(cells: np.ndarray, counts: np.ndarray, wanted: list[np.ndarray], tolerance: float = 1e-10, rounds: int = 20_000) -> np.ndarray:
    """Weights of ``counts`` whose shares per answer equal ``wanted`` for every question.

    ``cells`` holds the answer number of each count to each question. The weights are
    scaled to one question after the other until all of them fit.
    """
    weights = counts / counts.sum()
    for _ in range(rounds):
        off = 0.0
        for answers, share in zip(cells.T, wanted):
            now = np.bincount(answers, weights, len(share))
            off = max(off, np.abs(now - share).max())
            weights = weights * (share / now)[answers]
        if off < tolerance:
            break
    return weights


def reweighted_levels(survey: DataFrame, requests: DataFrame, questions: list[str], level: str) -> list[tuple[str, int, float, float]]:
    """(level, rows, share, weighted share) of the survey, weighted so that its answers are as frequent as among the requests.

    Rows with an answer that the other side lacks are left out. Both sides are first
    counted per combination of answers; there are a few thousand of these at most.
    """
    sheets = survey.groupBy(*questions, level).agg(F.count(F.lit(1)).alias("n")).collect()
    asked = requests.groupBy(*questions).agg(F.count(F.lit(1)).alias("n")).collect()
    while True:
        common = [{r[q] for r in sheets} & {r[q] for r in asked} for q in questions]
        keep = [[r for r in side if all(r[q] in c for q, c in zip(questions, common))] for side in (sheets, asked)]
        done = len(keep[0]) == len(sheets) and len(keep[1]) == len(asked)
        sheets, asked = keep
        if done:
            break
    if not sheets:
        return []
    order = [sorted(c) for c in common]
    sheets.sort()
    cells = np.array([[o.index(r[q]) for q, o in zip(questions, order)] for r in sheets])
    total = sum(r["n"] for r in asked)
    wanted = [np.array([sum(r["n"] for r in asked if r[q] == a) / total for a in o]) for q, o in zip(questions, order)]
    counts = np.array([r["n"] for r in sheets], float)
    weights = rake(cells, counts, wanted)
    own = np.array([r[level] for r in sheets])
    return [(str(name), int(counts[own == name].sum()), float(counts[own == name].sum() / counts.sum()), float(weights[own == name].sum() / weights.sum()))
            for name in np.unique(own)]


def reweighted_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight levels to expect among people who request predictions, from survey rows weighted to resemble them."""
    report = clean_for_reports(survey_responses(spark, data_dir), columns=["weight_level", *QUESTIONS])
    listed = F.col("weight_level").isNotNull()
    for question, labels in QUESTIONS.items():
        listed = listed & F.coalesce(F.col(question).isin(list(labels.values())), F.lit(False))
    rows = reweighted_levels(report.where(listed), validated(read_requests(spark, data_dir)).where("is_valid"), list(QUESTIONS), "weight_level")
    found = spark.createDataFrame(rows, "weight_level string, n_rows long, survey_share double, weighted_share double")
    return found.withColumn("sort_rank", category_rank(F.col("weight_level"), spec.REPORT_LEVEL_ORDER)).orderBy("sort_rank")
