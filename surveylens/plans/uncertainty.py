"""Margins of error of the dashboard's numbers, with people rather than rows as the independent units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.plans.cleaning import clean_for_reports
from surveylens.plans.reports import MEASURES, PANEL_KEYS, dashboard_panels
from surveylens.session import partitions_for
from surveylens.sources import survey_responses

#: Standard errors to each side of a value that cover it in 95 of 100 surveys.
WIDTH = 1.96
_MEASURES = MEASURES + ["activity"]
#: Each row adds to about ten panel values of its person, which one task holds for so many rows at once.
ROWS_PER_TASK = 100_000


def _parts() -> Column:
    """What a person's rows of one category combination add to each panel: the rows behind a value and the sum over them."""
    def part(panel: str, segment: Column, category: str, n: Column, total: Column, given: Column) -> Column:
        return F.when(given & (n > 0), F.struct(F.lit(panel).alias("panel"), segment.alias("segment"), F.lit(category).alias("category"),
                                                n.alias("n"), total.cast("double").alias("total")))

    def means(panel: str, segment: Column, measures: list[str]) -> list[Column]:
        return [part(panel, segment, m, F.col(f"n_{m}"), F.col(f"sum_{m}"), segment.isNotNull()) for m in measures]

    def shares(panel: str, group: str, answer: str, categories: list[str]) -> list[Column]:
        given = F.col(group).isNotNull() & F.col(answer).isNotNull()
        return [part(panel, F.col(group), c, F.col("n_rows"), F.when(F.col(answer) == c, F.col("n_rows")).otherwise(0), given) for c in categories]

    return F.array_compact(F.array(
        *means("overall", F.lit("all"), MEASURES), *means("gender", F.col("gender"), MEASURES),
        *shares("level_gender", "weight_level", "gender", list(spec.GENDER_LABELS.values())),
        *shares("group_history", "weight_group", "family_history", list(spec.YES_NO_LABELS.values())),
        *means("group_activity", F.col("weight_group"), ["activity"])))


def panel_margins(report: DataFrame, person: Column) -> DataFrame:
    """Every dashboard panel with the margin of error of each value; rows with an equal ``person`` vary together.

    A person's rows are first summed up per combination of categories, where the rows are
    read, so that very many rows of one person are no burden. A variance then needs only
    the people's sums of squares.
    """
    by_person = report.groupBy(person.alias("person"), *PANEL_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(m).alias(f"n_{m}") for m in _MEASURES], *[F.sum(F.col(m).cast("double")).alias(f"sum_{m}") for m in _MEASURES])
    added = [c for c in by_person.columns if c.startswith(("n_", "sum_"))]
    panels = dashboard_panels(by_person.groupBy(*PANEL_KEYS).agg(*[F.sum(c).alias(c) for c in added]))
    parts = by_person.repartition(partitions_for(report.sparkSession, report.count(), ROWS_PER_TASK), "person").select("person", F.inline(_parts()))
    people = parts.groupBy("person", "panel", "segment", "category").agg(F.sum("n").cast("double").alias("n"), F.sum("total").alias("total"))
    sums = people.groupBy("panel", "segment", "category").agg(
        F.sum("n").cast("long").alias("n_values"), F.count(F.lit(1)).alias("n_people"), F.sum("total").alias("t"),
        F.sum(F.col("total") * F.col("total")).alias("tt"), F.sum(F.col("total") * F.col("n")).alias("tn"), F.sum(F.col("n") * F.col("n")).alias("nn"))
    value = F.col("t") / F.col("n_values")
    spread = F.greatest(F.lit(0.0), F.col("tt") - 2 * value * F.col("tn") + value * value * F.col("nn"))
    margins = sums.select("panel", "segment", "category", "n_values", "n_people", (WIDTH * F.sqrt(spread) / F.col("n_values")).alias("margin"))
    return panels.select("panel", "segment", "category", "value").join(margins, ["panel", "segment", "category"], "left").select(
        "panel", "segment", "category", "value", F.coalesce("n_values", F.lit(0)).alias("n_values"), F.coalesce("n_people", F.lit(0)).alias("n_people"),
        "margin", (F.col("value") - F.col("margin")).alias("low"), (F.col("value") + F.col("margin")).alias("high"))


def dashboard_margins_of_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 95% margin of error of every number on the dashboard; rows without a respondent count as one person per sheet."""
    report = clean_for_reports(survey_responses(spark, data_dir), carry=["respondent_id", "response_id"], columns=PANEL_KEYS + _MEASURES)
    person = F.struct("respondent_id", F.when(F.col("respondent_id").isNull(), F.col("response_id")).alias("sheet"))
    return panel_margins(report, person)
