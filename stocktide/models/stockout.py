"""Logistic regression for the probability that an in-stock warehouse-item pair has a stockout within a week.

Each past week is a training example: features as of its end, labelled by whether the next week had a stockout.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import is_on_or_before
from stocktide.functions.stock import clamp_to_zero, closing_stock
from stocktide.operators.reports import deduplicate_reports, warehouse_item_window
from stocktide.period import Period
from stocktide.schemas import WAREHOUSE_ITEM_KEY
from stocktide.sources.folders import Location

HORIZON_DAYS = 7
MIN_DAYS = 7
FEATURE_COLUMNS = ("cover", "usual_cover", "cover_at_delivery", "share_out")
# Default days of cover at delivery, used until a warehouse-item pair has had its first delivery.
UNKNOWN_MARGIN = 3.0
# Bin width for the features. On their log scale, this is about a 10% change in stock.
FEATURE_STEP = 0.1


def compute_weekly_totals(ledger: DataFrame, cutoff_date: date) -> DataFrame:
    """Aggregate reports through `cutoff_date` by warehouse, item and week. Weeks end on that date's weekday."""
    week_end = F.date_add(
        "stock_date", F.datediff(F.lit(cutoff_date), "stock_date") % HORIZON_DAYS
    )
    received = clamp_to_zero("receipts").cast("double")
    return (
        deduplicate_reports(ledger.filter(is_on_or_before(cutoff_date)))
        # Partition by warehouse and item so this aggregation and the downstream windows share one shuffle.
        .repartition(*WAREHOUSE_ITEM_KEY)
        .withColumn("week_end", week_end)
        .groupBy(*WAREHOUSE_ITEM_KEY, "week_end")
        .agg(
            F.count("*").alias("days"),
            F.count_if(closing_stock() <= 0).alias("days_out"),
            F.sum(clamp_to_zero("issues")).alias("issued"),
            F.sum(clamp_to_zero(closing_stock())).alias("stock_days"),
            F.sum(received).alias("received"),
            F.sum(received * clamp_to_zero("opening_stock")).alias(
                "received_times_stock"
            ),
            F.max(
                F.when(F.col("stock_date") == F.col("week_end"), closing_stock())
            ).alias("closing_stock"),
        )
    )


def build_weekly_features(ledger: DataFrame, cutoff_date: date) -> DataFrame:
    """Build point-in-time features and the `ran_out` label for each warehouse-item pair in stock at a `week_end`.

    Stock is measured in days of cover at the pair's mean daily issues, on a log scale. `ran_out` is null if the
    following week has no report, as for the week that ends on `cutoff_date`.
    """
    weekly_window = warehouse_item_window().orderBy(F.unix_date("week_end"))

    def running_sum(column: str) -> Column:
        return F.sum(column).over(
            weekly_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    history = compute_weekly_totals(ledger, cutoff_date).select(
        *WAREHOUSE_ITEM_KEY,
        "week_end",
        "closing_stock",
        running_sum("days").alias("days_known"),
        (running_sum("issued") / running_sum("days") + 0.1).alias("rate"),
        (running_sum("stock_days") / running_sum("days")).alias("usual_stock"),
        F.try_divide(
            running_sum("received_times_stock"), running_sum("received")
        ).alias("stock_at_delivery"),
        F.sqrt(running_sum("days_out") / running_sum("days")).alias("share_out"),
        (F.sum("days_out").over(weekly_window.rangeBetween(1, HORIZON_DAYS)) > 0).alias(
            "ran_out"
        ),
    )
    rate = F.col("rate")
    return history.filter(F.col("closing_stock") > 0).select(
        *WAREHOUSE_ITEM_KEY,
        "week_end",
        "closing_stock",
        "days_known",
        F.log1p(F.col("closing_stock") / rate).alias("cover"),
        F.log1p(F.col("usual_stock") / rate).alias("usual_cover"),
        F.log1p(
            F.coalesce(F.col("stock_at_delivery") / rate, F.lit(UNKNOWN_MARGIN))
        ).alias("cover_at_delivery"),
        "share_out",
        "ran_out",
    )


def build_labels(ledger: DataFrame, as_of_date: date) -> DataFrame:
    """Build the `ran_out` label for each warehouse-item pair with reports in the week after `as_of_date`."""
    reports = deduplicate_reports(
        ledger.filter(Period.after(as_of_date, HORIZON_DAYS).covers())
    )
    return reports.groupBy(*WAREHOUSE_ITEM_KEY).agg(
        F.bool_or(closing_stock() <= 0).alias("ran_out")
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics for `risk` against `ran_out`, ignoring unlabelled rows."""
    labelled = predictions.filter(F.isnotnull("ran_out")).select(
        "risk", F.col("ran_out").cast("double").alias("label")
    )
    row_count, mean_risk, stockout_rate = labelled.agg(
        F.count("*"), F.avg("risk"), F.avg("label")
    ).first()
    has_both_classes = row_count > 0 and 0 < stockout_rate < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if has_both_classes
        else None
    )
    return {
        "holdings": row_count,
        "mean_risk": mean_risk,
        "share_out": stockout_rate,
        "area_under_roc": auc,
    }


@dataclass(frozen=True)
class StockoutModel:
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, features: DataFrame, bin_width: float = FEATURE_STEP) -> StockoutModel:
        """Fit the model on all labelled weeks with at least `MIN_DAYS` of history.

        Features are rounded to the nearest multiple of `bin_width`, and identical examples are aggregated. The
        optimizer then iterates over a weighted table whose size levels off as the ledger grows. A width of 0
        fits on the exact values.
        """
        binned_values = (
            F.rint(F.col(name) / bin_width) * bin_width if bin_width else F.col(name)
            for name in FEATURE_COLUMNS
        )
        bin_counts = (
            features.filter((F.col("days_known") >= MIN_DAYS) & F.isnotnull("ran_out"))
            .groupBy(
                *(
                    value.alias(name)
                    for value, name in zip(binned_values, FEATURE_COLUMNS, strict=True)
                ),
                "ran_out",
            )
            .agg(F.count("*").cast("double").alias("weight"))
        )
        # A low-weight example of each class keeps the fit well defined when the ledger has no stockouts.
        prior = features.sparkSession.range(0, 2, numPartitions=1).select(
            *(F.lit(0.0).alias(name) for name in FEATURE_COLUMNS),
            (F.col("id") == 1).alias("ran_out"),
            F.lit(0.01).alias("weight"),
        )
        examples = bin_counts.unionByName(prior).select(
            _features(), F.col("ran_out").cast("double").alias("label"), "weight"
        )
        return cls(
            LogisticRegression(
                weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
            ).fit(examples)
        )

    @classmethod
    def load(cls, path: Location) -> StockoutModel:
        return cls(LogisticRegressionModel.load(str(path)))

    def save(self, path: Location) -> None:
        self.regression.save(str(path))

    def score(self, features: DataFrame, as_of_date: date) -> DataFrame:
        """Predict the stockout `risk` of each warehouse-item pair with positive closing stock on `as_of_date`."""
        in_stock = features.filter(F.col("week_end") == as_of_date).select(
            *WAREHOUSE_ITEM_KEY, "closing_stock", _features()
        )
        risk = vector_to_array(F.col("probability"))[1]
        return self.regression.transform(in_stock).select(
            *WAREHOUSE_ITEM_KEY, "closing_stock", risk.alias("risk")
        )


def _features() -> Column:
    """Assemble the feature vector, adding days of cover capped at and just past the horizon, where risk is nonlinear."""
    cover_days = F.expm1("cover")
    capped_cover = (
        F.least(cover_days, F.lit(float(limit)))
        for limit in (HORIZON_DAYS, HORIZON_DAYS + 5)
    )
    return array_to_vector(F.array(*FEATURE_COLUMNS, *capped_cover)).alias("features")
