"""Tests for model performance on holdout data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.functions.dates import is_on_or_before
from stocktide.models import stockout
from stocktide.models.forecast import IssuesForecast
from stocktide.models.segments import (
    SHARE_COLUMNS,
    DemandSegments,
    build_weekday_profiles,
)
from stocktide.operators.reports import deduplicate_reports
from stocktide.period import Period
from stocktide.plans import estimates, sql
from stocktide.plans.inputs import LAST_TRAINING_DAY, read_ledger_rows
from stocktide.sources.folders import Folder
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    make_df,
    report,
    values,
)

WEEK = Period.after(LAST_TRAINING_DAY, 7)

BASELINES = f"""
SELECT warehouse_id, item_name, DATE '2021-05-31' + unnest(range(7))::int AS stock_date, baseline
FROM (
    SELECT warehouse_id, item_name, avg(issues) AS baseline FROM {sql.DEDUPLICATED_REPORTS}
    WHERE stock_date <= DATE '2021-05-30' GROUP BY ALL HAVING count(*) >= 14
)
"""
OUTCOMES = f"""
SELECT warehouse_id, item_name, max(closing_stock) FILTER (stock_date = DATE '2021-05-30') AS closing_stock,
       bool_or(closing_stock <= 0) FILTER (stock_date BETWEEN DATE '2021-05-31' AND DATE '2021-06-06') AS ran_out
FROM {sql.DEDUPLICATED_REPORTS} r GROUP BY ALL HAVING bool_or(stock_date = DATE '2021-05-30' AND r.closing_stock > 0)
"""
WEEKDAY_SHARES = ", ".join(
    f"sum(issues * (isodow(stock_date) = {day})::int) / sum(issues) AS {share}"
    for day, share in enumerate(SHARE_COLUMNS, 1)
)
PROFILES = f"""
SELECT item_name, sum(issues)::bigint AS total_issues, {WEEKDAY_SHARES}
FROM {sql.DEDUPLICATED_REPORTS} WHERE issues > 0 GROUP BY ALL HAVING count(DISTINCT stock_date) >= 14
"""


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def make_weekly_ledger(weekly_patterns: dict[str, list[int]]) -> list[dict]:
    """Build eight weeks of ledger rows, starting on a Monday, that repeat each item's seven daily issue quantities."""
    days = [(at("04-05") + timedelta(offset)).strftime("%m-%d") for offset in range(56)]
    return [
        report(i, day, item=item, issues=pattern[i % 7])
        for item, pattern in weekly_patterns.items()
        for i, day in enumerate(days)
    ]


def test_forecast_beats_mean_baseline_on_holdout_week(spark, sample):
    connection = connect_duckdb(
        sample, predicted=estimates.issues_forecast(spark, sample)
    )
    ((forecast_error, baseline_error),) = connection.execute(f"""
        SELECT sum(abs(forecast - issues)), sum(abs(baseline - issues))
        FROM predicted JOIN {sql.DEDUPLICATED_REPORTS} USING (warehouse_id, item_name, stock_date)
    """).fetchall()
    assert forecast_error <= 0.8 * baseline_error
    ledger_df = read_ledger_rows(spark, sample)
    metrics = IssuesForecast.fit(ledger_df, LAST_TRAINING_DAY).errors(ledger_df, WEEK)
    assert (metrics["forecast_error"], metrics["baseline_error"]) == pytest.approx(
        (forecast_error, baseline_error)
    )


def test_forecast_is_finite_for_every_warehouse_item_in_edge_case_ledger(
    spark, awkward
):
    predictions_df = estimates.issues_forecast(spark, awkward)
    assert_matches_sql(predictions_df.drop("forecast"), BASELINES, awkward)
    assert all(
        0 <= forecast < np.inf for forecast in values(predictions_df, "forecast")
    )


def test_forecast_is_robust_to_single_outlier(spark):
    rows = make_weekly_ledger({"Bolt": [50, 50, 50, 50, 50, 0, 0]})
    rows[0]["issues"] = 2**31 - 1
    predictions_df = IssuesForecast.fit(
        make_df(spark, rows), LAST_TRAINING_DAY
    ).predict(WEEK)
    daily_forecasts = [
        units for _, units in values(predictions_df, "stock_date", "forecast")
    ]
    assert daily_forecasts == pytest.approx([50] * 5 + [0, 0], abs=7)


def test_stockout_risk_meets_auc_and_calibration_thresholds_on_holdout_week(
    spark, samples
):
    scored_df = estimates.stockout_risk(spark, str(samples / "sf0.1"))
    risk, labels = map(
        np.array, zip(*values(scored_df.dropna(), "risk", "ran_out"), strict=True)
    )
    auc = (np.sign(risk[labels, None] - risk[None, ~labels]).mean() + 1) / 2
    assert auc >= 0.75 and abs(risk.mean() - labels.mean()) <= 0.05
    assert stockout.evaluate_predictions(scored_df)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_risk_is_valid_probability_for_every_in_stock_item_in_edge_case_ledger(
    spark, awkward
):
    scored_df = estimates.stockout_risk(spark, awkward)
    assert_matches_sql(scored_df.drop("risk"), OUTCOMES, awkward)
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk"))


def test_saved_model_predictions_ignore_data_after_training_cutoff(
    spark, tmp_path, samples
):
    ledger_df = read_ledger_rows(spark, str(samples / "sf0.001"))
    altered_df = ledger_df.withColumn(
        "issues",
        F.when(is_on_or_before(LAST_TRAINING_DAY), F.col("issues")).otherwise(9999),
    )

    def fit_and_predict(df, model_dir):
        forecast_df = (
            IssuesForecast.fit(df, LAST_TRAINING_DAY)
            .save(model_dir / "forecast")
            .predict(WEEK)
        )
        features_df = stockout.build_weekly_features(df, LAST_TRAINING_DAY)
        stockout.StockoutModel.fit(features_df).save(model_dir / "risk")
        scored_df = stockout.StockoutModel.load(model_dir / "risk").score(
            features_df, LAST_TRAINING_DAY
        )
        return [row[-1] for row in values(forecast_df) + values(scored_df)]

    assert fit_and_predict(altered_df, tmp_path / "altered") == pytest.approx(
        fit_and_predict(ledger_df, tmp_path / "real")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_inertia_and_assign_items_to_nearest_centroid(
    spark, samples, scale
):
    items = estimates.item_demand_segments(spark, str(samples / scale)).toPandas()
    shares = items[list(SHARE_COLUMNS)]
    centroids = shares.groupby(items.segment).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        squared_distances[items.index, items.segment].sum()
        <= 0.3 * ((shares - shares.mean()) ** 2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == items.segment).mean() >= 0.95


def test_weekday_shares_match_sql_for_edge_case_ledger(spark, awkward):
    assert_matches_sql(
        estimates.item_demand_segments(spark, awkward).drop("segment"),
        PROFILES,
        awkward,
    )


def test_saved_segments_cluster_by_weekly_pattern_not_volume_with_few_items(
    spark, tmp_path
):
    weekly_patterns = {
        "a": [9, 1, 1, 1, 1, 1, 1],
        "b": [90, 10, 10, 10, 10, 10, 10],
        "c": [0, 0, 0, 0, 0, 5, 5],
    }
    profiles_df = build_weekday_profiles(
        deduplicate_reports(make_df(spark, make_weekly_ledger(weekly_patterns)))
    )
    DemandSegments.fit(profiles_df, starts=1).save(Folder(spark, tmp_path))
    segments = dict(
        values(
            DemandSegments.load(Folder(spark, tmp_path)).assign(profiles_df),
            "item_name",
            "segment",
        )
    )
    assert segments["a"] == segments["b"] != segments["c"]


def test_feature_rounding_keeps_risk_within_tolerance(spark, samples):
    features_df = stockout.build_weekly_features(
        read_ledger_rows(spark, str(samples / "sf0.001")), LAST_TRAINING_DAY
    ).cache()
    models = (
        stockout.StockoutModel.fit(features_df, step)
        for step in (0, stockout.FEATURE_STEP)
    )
    exact, rounded = (
        [row[-1] for row in values(model.score(features_df, LAST_TRAINING_DAY))]
        for model in models
    )
    assert exact != rounded and exact == pytest.approx(rounded, abs=0.05)
