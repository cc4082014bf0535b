"""Forecast daily issues as a level per warehouse-item pair times a weekday seasonality pattern per item.

A single pair has too few observations per weekday, but an item's weekly seasonality is shared across
warehouses. Both components are ratios of sums, so fitting takes one pass over the ledger and no iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import WEEKDAYS, is_on_or_before
from stocktide.functions.stock import clamp_to_zero
from stocktide.operators.reports import deduplicate_reports, warehouse_item_window
from stocktide.period import Period
from stocktide.schemas import WAREHOUSE_ITEM_KEY
from stocktide.scratch import materialize
from stocktide.sources.folders import Location

MIN_DAYS = 14
# Additive smoothing: units of demand added to each weekday, so a rarely issued item gets a nearly flat pattern.
FLAT_PRIOR = 10.0
# Daily demand is capped at this multiple of (the warehouse-item pair's 90th percentile + 1).
SPIKE_LIMIT = 2.0


@dataclass(frozen=True)
class IssuesForecast:
    """`parameters` has one row per warehouse-item pair: `baseline` (the unadjusted mean), `level` and `pattern`."""

    parameters: DataFrame

    @classmethod
    def fit(cls, ledger: DataFrame, cutoff_date: date) -> IssuesForecast:
        """Fit on data up to and including `cutoff_date`, for warehouse-item pairs with enough history."""
        p90_issues = F.percentile(clamp_to_zero("issues"), 0.9).over(
            warehouse_item_window()
        )
        reports = deduplicate_reports(
            ledger.filter(is_on_or_before(cutoff_date))
        ).withColumn(
            "demand", F.least(clamp_to_zero("issues"), SPIKE_LIMIT * (p90_issues + 1))
        )
        matches_day = {
            day: F.weekday("stock_date") == index for index, day in enumerate(WEEKDAYS)
        }
        demand_stats = reports.groupBy(*WAREHOUSE_ITEM_KEY).agg(
            F.count("*").alias("days"),
            F.avg("issues").alias("baseline"),
            F.avg("demand").alias("mean"),
            *(F.count_if(matches_day[day]).alias(f"days_{day}") for day in WEEKDAYS),
            *(
                F.sum(matches_day[day].cast("int") * F.col("demand")).alias(
                    f"demand_{day}"
                )
                for day in WEEKDAYS
            ),
        )
        demand_stats = materialize(demand_stats)
        factors = (
            (F.sum(f"demand_{day}") + FLAT_PRIOR)
            / (F.sum(F.col("mean") * F.col(f"days_{day}")) + FLAT_PRIOR)
            for day in WEEKDAYS
        )
        patterns = demand_stats.groupBy("item_name").agg(
            F.array(*factors).alias("pattern")
        )
        exposure = sum(
            F.col(f"days_{day}") * F.col("pattern")[index]
            for index, day in enumerate(WEEKDAYS)
        )
        return cls(
            demand_stats.filter(F.col("days") >= MIN_DAYS)
            .join(patterns, "item_name")
            .select(
                *WAREHOUSE_ITEM_KEY,
                "baseline",
                (F.col("mean") * F.col("days") / exposure).alias("level"),
                "pattern",
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> IssuesForecast:
        return cls(spark.read.parquet(str(path)))

    def save(self, path: Location) -> IssuesForecast:
        """Write the model to a new directory and return the reloaded model."""
        self.parameters.write.parquet(str(path))
        return self.load(self.parameters.sparkSession, path)

    def predict(self, period: Period) -> DataFrame:
        """Return `baseline` and `forecast` for each warehouse-item pair and date in `period`."""
        forecast = F.col("level") * F.get("pattern", F.weekday("stock_date"))
        daily_parameters = self.parameters.withColumn("stock_date", period.each_day())
        return daily_parameters.select(
            *WAREHOUSE_ITEM_KEY, "stock_date", "baseline", forecast.alias("forecast")
        )

    def errors(self, ledger: DataFrame, period: Period) -> dict[str, float | None]:
        """Compute the total absolute error of the forecast and the baseline over the reported days in `period`."""
        actuals = deduplicate_reports(ledger.filter(period.covers()))
        joined = self.predict(period).join(actuals, [*WAREHOUSE_ITEM_KEY, "stock_date"])
        errors = joined.agg(
            F.count("*").alias("days_compared"),
            F.sum(F.abs(F.col("forecast") - F.col("issues"))).alias("forecast_error"),
            F.sum(F.abs(F.col("baseline") - F.col("issues"))).alias("baseline_error"),
        )
        return errors.first().asDict()
