"""Groups of store regions whose sales rise and fall alike over the weeks of the year."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions import week_number
from weekcast.operators.stats import join_on_keys

WEEKS = 52
# A profile counts as nearer to another cluster only beyond this relative difference of distances.
NEARER = 1e-8


def region_profiles(rows: DataFrame) -> DataFrame:
    """One row per region: ``regionid`` and ``profile``, 52 numbers in week order.

    ``rows`` hold ``regionid, product, yearweek, qty`` with numeric quantities. Every quantity is divided
    by the median of its series; series whose median is 0 or less are left out. A profile holds the median
    of those quotients per week, and 1 for weeks without rows.
    """
    week = week_number(F.col("yearweek"))
    rows = rows.where(F.col("regionid").isNotNull() & week.between(1, WEEKS)).withColumn("_week", week)
    levels = rows.groupBy("regionid", "product").agg(F.median("qty").alias("_level")).where("_level > 0")
    scaled = join_on_keys(rows, levels, ["regionid", "product"]).withColumn("_share", F.col("qty") / F.col("_level"))
    medians = scaled.groupBy("regionid", "_week").agg(F.median("_share").alias("_median"))
    by_week = medians.groupBy("regionid").agg(
        F.map_from_entries(F.collect_list(F.struct("_week", "_median"))).alias("_by_week"))
    weeks = F.sequence(F.lit(1), F.lit(WEEKS))
    profile = F.transform(weeks, lambda w: F.coalesce(F.try_element_at("_by_week", w), F.lit(1.0)))
    return by_week.select("regionid", profile.alias("profile"))


def _distance(profile: Column, centre: list[float]) -> Column:
    squares = F.zip_with(profile, F.lit(centre), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance to the nearest centre and its number from 0, the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(F.col("profile"), centre).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, centre in enumerate(centres)]))


def settle(profiles: DataFrame, centres: list[list[float]], k: int) -> list[list[float]]:
    """Moves centres until no profile is nearer to the mean of another cluster than to its own.

    ``profiles`` holds different profiles with the number of regions that have each (``n``). Every round
    moves profiles to the nearest centre and centres to the mean of their profiles, which lowers the sum of
    squared distances, so the rounds end. A cluster that lost all its profiles starts anew at the profile
    farthest from its centre. Only ``k`` centres ever reach the driver.
    """
    while True:
        placed = profiles.withColumn("_at", _nearest(centres))
        groups = placed.groupBy("_at.cluster").agg(
            Summarizer.mean(array_to_vector("profile"), F.col("n").cast("double")).alias("mean"),
            F.max_by("profile", "_at.distance").alias("farthest"), F.max("_at.distance").alias("distance"))
        found = {row["cluster"]: row for row in groups.collect()}
        means = [found[i]["mean"].toArray().tolist() for i in sorted(found)]
        if len(found) < k:
            apart = sorted((row for row in found.values() if row["distance"] > 0), key=lambda row: -row["distance"])
            centres = means + [list(row["farthest"]) for row in apart[:k - len(found)]]
            continue
        own = F.element_at(F.array(*[_distance(F.col("profile"), mean) for mean in means]), F.col("_at.cluster") + 1)
        if placed.where(own > _nearest(means)["distance"] * (1 + NEARER) + 1e-12).isEmpty():
            return centres
        centres = means


def cluster_profiles(profiles: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """``profiles`` with ``cluster``, a number from 1 to ``k``; no cluster is empty.

    Spark's k-means finds the first centres and :func:`settle` finishes them. Equal profiles share a
    cluster; with at most ``k`` different ones, each is a cluster of its own. Different profiles are cached
    while they settle; ``profiles`` is read several times before that, so pass a stored or cached table.
    """
    different = profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("n"))
    few = [list(row["profile"]) for row in different.select("profile").limit(k + 1).collect()]
    if not few:
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    if len(few) <= k:
        centres = sorted(few)
    else:
        points = different.select(array_to_vector("profile").alias("features"), F.col("n").cast("double"))
        model = KMeans(k=k, seed=seed, weightCol="n", maxIter=50, tol=1e-9).fit(points)
        different.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            centres = settle(different, [centre.tolist() for centre in model.clusterCenters()], k)
        finally:
            different.unpersist()
    return profiles.withColumn("cluster", (_nearest(centres)["cluster"] + 1).cast("int"))
