"""Queries that use sketches and ML models. Results are validated against error bounds rather than reference SQL.

Each query saves its sketches or model under the `store` folder, or in a scratch folder if none is given. If the
store already contains the model, the query skips training and applies the saved model.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.models import stockout
from stocktide.models.forecast import IssuesForecast
from stocktide.models.segments import (
    CENTRES_FILE,
    DemandSegments,
    build_weekday_profiles,
)
from stocktide.operators import estimates
from stocktide.period import Period
from stocktide.plans.inputs import (
    LAST_TRAINING_DAY,
    read_deduplicated_reports,
    read_ledger_rows,
    read_ledger_for_grouping,
)
from stocktide.schemas import WAREHOUSE_ITEM_KEY
from stocktide.scratch import materialize, create_scratch_folder
from stocktide.sources.folders import Folder

log = logging.getLogger(__name__)

QUALITY_FILE = "held_out_quality.json"


def distinct_items_approx(
    spark: SparkSession, data_dir: str, store: str = ""
) -> DataFrame:
    """Estimate the number of distinct items issued per warehouse and month, and overall, using sketches."""
    sketch_folder = _resolve_store_folder(spark, store, "sketches") / "issued_items"
    if not sketch_folder.exists():
        estimates.sketch_issued_items(read_ledger_rows(spark, data_dir)).write.parquet(
            sketch_folder.path
        )
    return estimates.estimate_distinct_items(spark.read.parquet(sketch_folder.path))


def closing_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of closing value per day."""
    return estimates.closing_value_quantiles(read_ledger_rows(spark, data_dir))


def issues_forecast(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_TRAINING_DAY,
    store: str = "",
) -> DataFrame:
    """Forecast each warehouse's daily issues of each item for the week after `last_day`.

    A newly trained model is saved with its error on that holdout week and the error of a mean baseline.
    """
    holdout_week = Period.after(last_day, 7)
    folder = _resolve_store_folder(spark, store, "forecast")
    if (folder / QUALITY_FILE).exists():
        return IssuesForecast.load(spark, folder / "model").predict(holdout_week)
    model = IssuesForecast.fit(
        read_ledger_for_grouping(spark, data_dir), last_day
    ).save(folder / "model")
    _log_model_metrics(
        folder,
        model.errors(
            read_ledger_for_grouping(spark, data_dir, holdout_week), holdout_week
        ),
    )
    return model.predict(holdout_week)


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_TRAINING_DAY,
    signal_step: float = stockout.FEATURE_STEP,
    store: str = "",
) -> DataFrame:
    """Return the one-week stockout probability and actual outcome for each item in stock on `last_day`.

    A newly trained model is saved with its evaluation metrics for that holdout week.
    """
    holdout_week = Period.after(last_day, stockout.HORIZON_DAYS)
    folder = _resolve_store_folder(spark, store, "stockout")
    features_df = materialize(
        stockout.build_weekly_features(
            read_ledger_for_grouping(spark, data_dir), last_day
        )
    )
    labels_df = stockout.build_labels(
        read_ledger_for_grouping(spark, data_dir, holdout_week), last_day
    )

    def score_and_join_labels(model: stockout.StockoutModel) -> DataFrame:
        return model.score(features_df, last_day).join(
            labels_df, list(WAREHOUSE_ITEM_KEY), "left"
        )

    if (folder / QUALITY_FILE).exists():
        return score_and_join_labels(stockout.StockoutModel.load(folder / "model"))
    model = stockout.StockoutModel.fit(features_df, signal_step)
    model.save(folder / "model")
    predictions_df = materialize(score_and_join_labels(model))
    _log_model_metrics(folder, stockout.evaluate_predictions(predictions_df))
    return predictions_df


def item_demand_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, store: str = ""
) -> DataFrame:
    """Cluster items by their day-of-week demand profile and save the centroids."""
    profiles_df = materialize(
        build_weekday_profiles(read_deduplicated_reports(spark, data_dir))
    )
    folder = _resolve_store_folder(spark, store, "segments")
    if not (folder / CENTRES_FILE).exists():
        DemandSegments.fit(profiles_df, segments).save(folder)
    return DemandSegments.load(folder).assign(profiles_df)


def _resolve_store_folder(spark: SparkSession, store: str, kind: str) -> Folder:
    return Folder(spark, store) / kind if store else create_scratch_folder(spark, kind)


def _log_model_metrics(folder: Folder, metrics: dict[str, float | None]) -> None:
    folder.write_json(QUALITY_FILE, metrics)
    log.info("the model in %s scores %s on the held-out week", folder, metrics)
