"""Production next-day forecast, scoring each day with point-in-time features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import ONE_DAY, day_literal
from postlens.models.classifiers import Classifier, fit_forest
from postlens.models.saved import save_if_absent
from postlens.models.training import HISTORY_FEATURES, TrainingSet
from postlens.operators.features import (
    build_point_in_time_features,
    is_available_as_of,
    with_target_day_labels,
)
from postlens.operators.roc import compute_roc_auc
from postlens.sources import schemas
from postlens.sources.catalog import (
    is_finished,
    mark_finished,
    read_catalog_table,
    overwrite_partition,
)
from postlens.sources.workspace import materialize, make_unique_path

log = logging.getLogger(__name__)

_SCORE_TABLE_COLUMNS = (
    "influencer_id",
    "number_of_posts",
    "time_from_last_post",
    "score",
    "target_day",
)


@dataclass(frozen=True)
class Forecast:
    """Forecast `scores` with their observed labels, and the ROC AUC for each day."""

    model_path: str
    scores: DataFrame
    daily_auc: dict[date, float | None]


def run_daily_forecast(
    spark: SparkSession,
    influencers_table: str,
    history_table: str,
    scores_table: str,
    days: Sequence[date],
    model_dir: str,
    run_id: str,
    label_delay_days: int = 2,
) -> Forecast:
    """Score influencers for each of `days`, writing one partition of `scores_table` per day.

    Each day uses only rows dated and loaded before it, so late-arriving data never changes a
    forecast. If `model_dir` has no model, a random forest is trained on the day `label_delay_days`
    before the first day, with labels as of the first day; the delay lets most of those posts arrive.

    Each day overwrites only its own partition and is then marked as finished for `run_id`. Reusing
    a `run_id` resumes with the unfinished days; a new one reprocesses all of `days`. Labels are
    derived from the current history rather than stored with the scores.
    """
    influencers = read_catalog_table(spark, influencers_table, schemas.INFLUENCERS)
    history = read_catalog_table(spark, history_table, schemas.POSTING_HISTORY)
    days = sorted(set(days))
    if not days:
        raise ValueError("Name at least one day to forecast.")

    def fit_and_save(path: str) -> None:
        training_days = [days[0] - label_delay_days * ONE_DAY]
        examples = build_point_in_time_features(influencers, history, training_days)
        examples = with_target_day_labels(
            examples, history.filter(is_available_as_of(days[0])), training_days
        )
        fit_forest(TrainingSet.of(examples, HISTORY_FEATURES)).save(path)

    model_path = save_if_absent(spark, model_dir, fit_and_save)
    pending = [
        day for day in days if not is_finished(spark, scores_table, run_id, str(day))
    ]
    if pending:
        # Score all pending days in one pass over the history; each write reads only its partition.
        scored = Classifier.load(model_path).score(
            build_point_in_time_features(influencers, history, pending)
        )
        scored = scored.select(*_SCORE_TABLE_COLUMNS)
        staging_path = make_unique_path(spark, "forecasts")
        scored.write.partitionBy("target_day").parquet(staging_path)
        scored = spark.read.schema(scored.schema).parquet(staging_path)
        for day in pending:
            overwrite_partition(scored, scores_table, "target_day", str(day))
            mark_finished(spark, scores_table, run_id, str(day))

    stored = spark.table(scores_table).filter(
        F.col("target_day").isin(*map(day_literal, days))
    )
    scores = with_target_day_labels(stored, history, days).select(
        "target_day", *_SCORE_TABLE_COLUMNS[:-1], "label"
    )
    scores = materialize(scores, "forecast_outcomes")
    auc_by_day = dict(
        compute_roc_auc(scores, ["target_day"]).select("target_day", "auc").collect()
    )
    for day in days:
        log.info("Area under ROC on %s: %s", day, auc_by_day.get(day))
    return Forecast(model_path, scores, {day: auc_by_day.get(day) for day in days})
