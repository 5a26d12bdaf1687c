"""Types of generation mixes: which countries are alike, and when one moved to another type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.mix import rank_rows
from gridlens.plans.world import country_share_columns
from gridlens.sources.tables import read_table
from gridlens.vocab import COUNTRY_MEASURES

TYPES = 8
STARTS = 3
MOST_STARTS = 30


def _best_grouping(mixes: DataFrame, types: int) -> KMeansModel:
    """The closest of several k-means groupings; starts that leave a type empty are made up for by further ones."""
    best = None
    for seed in range(MOST_STARTS):
        model = KMeans(k=types, seed=seed, initSteps=3, maxIter=200, tol=5e-4).fit(mixes)
        used = sum(size > 0 for size in model.summary.clusterSizes)
        found = (-used, model.summary.trainingCost)
        if best is None or found < best[0]:
            best = found, model
        if seed + 1 >= STARTS and best[0][0] == -types:
            break
    return best[1]


def mix_types_of(country_energy: DataFrame, types: int = TYPES) -> DataFrame:
    """(country, year, mix_type, distance): each yearly mix with its type and its distance to the type's mean mix.

    Types are numbered from 1 by falling number of mixes.  A mix without any generation belongs to
    none and is left out.  With fewer different mixes than types, each is a type of its own.
    """
    sources = list(COUNTRY_MEASURES.values())
    mixes = country_share_columns(country_energy).select("country", "year", F.array(*sources).alias("mix")).where(
        F.forall("mix", lambda share: share.isNotNull()))
    different = mixes.select("mix").distinct().limit(types).count()
    if different < 2:
        return mixes.select("country", "year", F.lit(1).alias("mix_type"), F.lit(0.0).alias("distance"))
    points = mixes.withColumn("features", array_to_vector("mix"))
    typed = _best_grouping(points, different).transform(points)
    means = typed.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("mixes"), F.array(*[F.avg(F.col("mix")[i]) for i in range(len(sources))]).alias("centre"))
    numbered = rank_rows(means, [], [F.desc("mixes"), F.asc("prediction")], "mix_type")
    squares = F.transform(F.arrays_zip("mix", "centre"), lambda pair: F.pow(pair["mix"] - pair["centre"], F.lit(2.0)))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return typed.join(numbered, "prediction").select("country", "year", "mix_type", distance.alias("distance"))


def generation_mix_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly generation mixes of all countries sorted into eight types."""
    return mix_types_of(read_table(spark, data_dir, "country_energy"))
