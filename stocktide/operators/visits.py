"""Business rules and statistics for website visits. Messages with the same `visit_id` are duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import utc_hour
from stocktide.operators.joins import look_up

ALLOWED_DELAY = timedelta(minutes=10)
HOUR = timedelta(hours=1)
STATS_KEY = ("interval_timestamp", "last_action")


def is_within_interval(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Check whether `start <= end <= start + interval`. Evaluates to false, not null, if either timestamp is null."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return elapsed_micros.between(0, interval // timedelta(microseconds=1)).eqNullSafe(
        True
    )


def is_timely(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether a visit was received at or after its event time and within the allowed delay."""
    return is_within_interval("visited_at", "received_at", allowed_delay)


def visit_hour() -> Column:
    return utc_hour("visited_at").alias("interval_timestamp")


def compute_hourly_statistics(
    visits_df: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Aggregate visits, distinct visitors, duration and early or late arrivals by hour and last action."""
    timely = is_timely(allowed_delay).alias("timely")
    return (
        visits_df.filter(F.col("visited_at").isNotNull())
        .select(
            "visit_id", "visitor_id", visit_hour(), "last_action", "duration", timely
        )
        .distinct()
        .groupBy(*STATS_KEY)
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.sum("duration").alias("duration"),
            F.count_if(~F.col("timely")).alias("untimely_visits"),
        )
    )


def filter_cart_visits(visits_df: DataFrame) -> DataFrame:
    """Return the visits that ended at the cart and have an event time."""
    ended_at_cart = (F.col("last_action") == "cart") & F.col("visited_at").isNotNull()
    return visits_df.filter(ended_at_cart).select(
        "visit_id", "visitor_id", "visited_at", "duration"
    )


def purchases(visits_df: DataFrame) -> DataFrame:
    """Return the visitor and time of each purchase. Anonymous purchases cannot match a cart, so they are dropped."""
    return (
        visits_df.filter(F.col("last_action") == "purchase")
        .select("visitor_id", "visited_at")
        .dropna()
    )


def filter_abandoned_carts(carts_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Return the carts whose visitor made no purchase within the following hour."""
    return (
        _with_purchase_flag(carts_df, purchases_df)
        .filter(~F.col("cleared"))
        .drop("cleared")
    )


def filter_converted_carts(carts_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Return the carts whose visitor made a purchase within the following hour."""
    return _with_purchase_flag(carts_df, purchases_df).filter("cleared").drop("cleared")


def _with_purchase_flag(carts_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Add `cleared`, which is true if the cart's visitor made a purchase within the following hour.

    A matching purchase must fall in the cart's hourly bucket or the next, so it is enough to check the last
    purchase in that bucket and the first in the next. Each cart therefore joins at most one row, which avoids
    fan-out even on a hot key, such as a kiosk where everyone shares one visitor id.
    """
    hour_bucket = F.unix_seconds(utc_hour("visited_at"))
    is_next_hour = F.col("hours_ahead") == 1
    candidates_df = (
        purchases_df.withColumn("hours_ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "visitor_id",
            (hour_bucket - F.col("hours_ahead") * HOUR.seconds).alias("hour"),
        )
        .agg(
            F.max(F.when(~is_next_hour, F.col("visited_at"))).alias("last_in_hour"),
            F.min(F.when(is_next_hour, F.col("visited_at"))).alias("first_in_next"),
        )
    )
    is_converted = is_within_interval(
        "visited_at", "last_in_hour", HOUR
    ) | is_within_interval("visited_at", "first_in_next", HOUR)
    joined_df = look_up(
        carts_df.withColumn("hour", hour_bucket), candidates_df, ["visitor_id", "hour"]
    )
    return joined_df.select(*carts_df.columns, is_converted.alias("cleared"))
