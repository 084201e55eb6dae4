"""Songs for each listener, from what listeners of similar taste play."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

TASTES = 16
_SEED = 7


def listener_tastes(heard: DataFrame, tastes: int = TASTES) -> DataFrame:
    """Each listener's group of similar taste: `user_id` and `taste`, from distinct (user_id, song_id) rows.

    Listeners are placed by a factor model of who played what, then grouped by k-means.
    """
    # The factor model takes whole numbers; two songs that share one only blur the taste a little.
    played = heard.select("user_id", F.pmod(F.xxhash64("song_id"), F.lit(2**31 - 1)).cast("int").alias("song"), F.lit(1.0).alias("played"))
    model = ALS(
        userCol="user_id", itemCol="song", ratingCol="played", implicitPrefs=True, rank=12, maxIter=8, regParam=0.05, alpha=10.0, seed=_SEED
    ).fit(played)
    placed = Normalizer(inputCol="factors", outputCol="place").transform(
        model.userFactors.select(F.col("id").alias("user_id"), array_to_vector("features").alias("factors"))
    ).select("user_id", "place").checkpoint()
    # By row, k-means also takes fewer different listeners than groups.
    groups = KMeans(featuresCol="place", predictionCol="taste", k=tastes, seed=_SEED, solver="row").fit(placed)
    return groups.transform(placed).select("user_id", "taste")


def recommend_songs(songplays: DataFrame, count: int = 10, tastes: int = TASTES, trust: float = 10.0) -> DataFrame:
    """`count` songs for each listener that it hasn't played, likeliest first: `user_id`, `rank`, `song_id`.

    Each taste has a list of all songs, ordered by how many of its listeners play them;
    the share among all listeners weighs as much as `trust` listeners of the taste. A
    listener gets the first songs of its taste's list that it doesn't know. Only the gaps
    between its known songs are looked at, so listeners and songs are never paired. Plays
    without a listener or a song don't count; without plays there are no rows.
    """
    ensure_checkpoint_dir(songplays.sparkSession)
    heard = songplays.select("user_id", "song_id").where("user_id is not null and song_id is not null").distinct().checkpoint()
    if heard.isEmpty():
        return heard.select("user_id", F.lit(1).alias("rank"), "song_id")
    grouped = heard.join(listener_tastes(heard, tastes), "user_id").checkpoint()
    everyone = heard.agg(F.count_distinct("user_id")).scalar()
    popular = heard.groupBy("song_id").agg((F.count(F.lit(1)) / everyone * trust).alias("base"))
    fans = grouped.groupBy("taste", "song_id").agg(F.count(F.lit(1)).alias("fans"))
    best_first = Window.partitionBy("taste").orderBy(F.desc("score"), "song_id")
    lists = (
        popular.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(tastes - 1))))
        .join(fans, ["taste", "song_id"], "left")
        .select("taste", "song_id", (F.col("base") + F.coalesce("fans", F.lit(0))).alias("score"))
        .select("taste", "song_id", F.row_number().over(best_first).alias("place"))
        .checkpoint()
    )
    known = grouped.join(lists, ["taste", "song_id"]).select("user_id", "taste", "place")
    start = grouped.select("user_id", "taste", F.lit(0).alias("place")).distinct()
    in_list = Window.partitionBy("user_id").orderBy("place")
    # Before the n-th known song, which has the place p, lie p - n songs that the listener doesn't know.
    gaps = (
        known.union(start)
        .select("user_id", "taste", "place", F.lead("place").over(in_list).alias("next"), (F.col("place") - F.row_number().over(in_list) + 1).alias("passed"))
        .withColumn("last", F.least(F.col("next") - 1, F.col("place") + count - F.col("passed")))
        .where((F.col("passed") < count) & (F.col("last") > F.col("place")))
    )
    chosen = gaps.select(
        "user_id", "taste", "passed", F.posexplode(F.sequence(F.col("place") + 1, F.col("last"))).alias("step", "place")
    )
    return chosen.join(lists, ["taste", "place"]).select(
        "user_id", (F.col("passed") + F.col("step") + 1).alias("rank"), "song_id"
    )
