"""Market segments: regions whose home values rose and fell alike."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.plans.accuracy import usable
from hearth.plans.releases import home_values
from hearth.sources.wide import month_columns

SEGMENTS = 8
#: Yearly changes that make a region's profile.
YEARS = 10
#: Starting points tried; the closest grouping is kept.
ATTEMPTS = 6


def year_profiles(wide: DataFrame, years: int = YEARS) -> DataFrame:
    """``RegionID, profile``: the last yearly changes from December to December, NULL where a value is missing or not above 0."""
    december = [F.col(name) for name, date in month_columns(wide) if date.month == 12][-years - 1:]
    whole = F.lit(len(december) == years + 1)
    for value in december:
        whole = whole & usable(value)
    changes = F.array(*[F.when(whole, now / then - 1) for then, now in zip(december, december[1:])])
    return wide.select("RegionID", F.when(whole, changes).alias("profile")).dropDuplicates(["RegionID"])


def market_segments(spark: SparkSession, data_dir: str, segments: int = SEGMENTS) -> DataFrame:
    """Every ranked region's segment, numbered by falling size, and its distance from the segment's mean profile.

    Regions without a whole profile belong to none. With fewer different
    profiles than segments, there are as many segments as profiles.
    """
    regions = year_profiles(home_values(spark, data_dir).where(F.col("SizeRank") > 0)).persist(StorageLevel.MEMORY_AND_DISK)
    points = regions.where("profile IS NOT NULL").withColumn("features", array_to_vector("profile"))
    kinds = points.select("profile").distinct().limit(segments).count()
    if kinds < 2:
        placed = points.select("RegionID", "profile", F.lit(0).alias("found"))
    else:
        def attempt(seed: int) -> KMeansModel:
            return KMeans(k=kinds, maxIter=200, tol=1e-7, seed=seed, predictionCol="found").fit(points)

        # Each attempt is a long row of short jobs, so they run side by side.
        with ThreadPool(ATTEMPTS) as pool:
            models = pool.map(inheritable_thread_target(spark)(attempt), range(1, ATTEMPTS + 1))
        best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
        placed = best.transform(points).select("RegionID", "profile", "found")
    # A row for each segment.
    means = placed.groupBy("found").agg(F.count(F.lit(1)).alias("regions"), F.array(*[
        F.avg(F.get("profile", i)) for i in range(YEARS)]).alias("mean"))
    named = means.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("regions"), "mean")))
    apart = F.aggregate(F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    found = placed.join(F.broadcast(named), "found").select("RegionID", "segment", "regions", F.sqrt(apart).alias("distance"))
    return regions.select("RegionID").join(found, "RegionID", "left")
