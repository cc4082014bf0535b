"""K-means segmentation of items by weekday demand profile."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import WEEKDAYS
from stocktide.sources.folders import Folder

MIN_DAYS = 14
SHARE_COLUMNS = tuple(f"share_{day}" for day in WEEKDAYS)
CENTRES_FILE = "centres.json"


def build_weekday_profiles(reports: DataFrame) -> DataFrame:
    """Compute total issues and each weekday's share of them, for each item issued on at least `MIN_DAYS` days."""
    daily = (
        reports.filter(F.col("issues") > 0)
        .groupBy("item_name", "stock_date")
        .agg(F.sum("issues").alias("issues"))
    )
    shares = (
        (
            F.sum((F.weekday("stock_date") == index).cast("int") * F.col("issues"))
            / F.sum("issues")
        ).alias(share)
        for index, share in enumerate(SHARE_COLUMNS)
    )
    return (
        daily.groupBy("item_name")
        .agg(F.count("*").alias("days"), F.sum("issues").alias("total_issues"), *shares)
        .filter(F.col("days") >= MIN_DAYS)
        .drop("days")
    )


@dataclass(frozen=True)
class DemandSegments:
    """`centres` holds each segment's cluster centre as seven weekday shares, starting with Monday."""

    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_segments: int = 4, starts: int = 3
    ) -> DemandSegments:
        """Fit k-means with several seeds and keep the best, since a local optimum can merge two distinct patterns.

        `profiles` is read many times, so it should be materialized. Segments are numbered in sorted centre order,
        which keeps their ids stable between fits.
        """
        if profiles.isEmpty():
            return cls([[1 / len(SHARE_COLUMNS)] * len(SHARE_COLUMNS)])
        features = profiles.select(
            array_to_vector(F.array(*SHARE_COLUMNS)).alias("features")
        )
        # The row solver also handles fewer distinct profiles than segments.
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-6, solver="row")
            for seed in range(starts)
        ]
        with ThreadPoolExecutor(starts) as pool:
            models = list(
                pool.map(lambda estimator: estimator.fit(features), estimators)
            )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(sorted(centre.tolist() for centre in best_model.clusterCenters()))

    @classmethod
    def load(cls, folder: Folder) -> DemandSegments:
        return cls(
            [
                [centre[share] for share in SHARE_COLUMNS]
                for centre in folder.read_json(CENTRES_FILE)
            ]
        )

    def save(self, folder: Folder) -> None:
        folder.write_json(
            CENTRES_FILE,
            [dict(zip(SHARE_COLUMNS, centre, strict=True)) for centre in self.centres],
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre."""
        distances = (
            F.struct(
                sum(
                    (F.col(share) - coord) ** 2
                    for share, coord in zip(SHARE_COLUMNS, centre, strict=True)
                ).alias("distance"),
                F.lit(segment_id).alias("segment"),
            )
            for segment_id, centre in enumerate(self.centres)
        )
        return profiles.withColumn("segment", F.array_min(F.array(*distances)).segment)
