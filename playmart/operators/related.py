"""Artists related by being played in the same sessions.

An artist's sessions are a set, and two artists are as similar as the Jaccard
similarity of their sets. Each artist's best partners are found exactly, without
comparing all artists and without listing all pairs that share a session: sets of
very different sizes can't be similar. The artists of one session that have the
fewest sessions give an artist a similarity that its best partners reach at least,
so partners whose size rules that out are left out before pairs are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_PART = 500


def related_artists(fact: DataFrame, k: int = 10, session_part: int = SESSION_PART) -> DataFrame:
    """The k artists most similar to each artist: `rank`, `similarity`, `shared_sessions`.

    Equal similarities are ranked by shared sessions, then by id. Sessions of more
    than `session_part` artists are split, and each part meets each artist on its own.
    """
    played = fact.where("session_id is not null and artist_id is not null").select("session_id", "artist_id").distinct()
    sizes = played.groupBy("artist_id").agg(F.count("*").alias("sessions"))
    large = (
        played.groupBy("session_id")
        .agg(F.ceil(F.count("*") / session_part).alias("parts"))
        .where("parts > 1")
    )
    placed = (
        played.join(sizes, "artist_id")
        .join(large, "session_id", "left")
        .withColumn("part", F.pmod(F.xxhash64("artist_id"), F.coalesce("parts", F.lit(1))))
    )
    parts = placed.groupBy("session_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("sessions", "artist_id"))).alias("others")
    )

    # The k smallest others share at least this session, so the k-th best similarity is no less than `reached`.
    smallest = F.get("others", F.lit(k))["sessions"]
    reached = F.coalesce((1 - 1e-9) / (F.col("sessions") + smallest - 1), F.lit(0.0))
    possible = F.filter(
        "others",
        lambda other: (other["artist_id"] != F.col("artist_id"))
        & (F.least(other["sessions"], F.col("sessions")) >= F.col("reached") * F.greatest(other["sessions"], F.col("sessions"))),
    )
    # Many more pairs than rows leave this join, so adaptive execution mustn't merge its partitions by their size before it.
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        placed.select("session_id", "artist_id", "sessions")
        .repartition(tasks, "session_id")
        .join(parts, "session_id")
        .withColumn("reached", reached)
        .select("artist_id", "sessions", F.explode(possible).alias("other"))
        .groupBy("artist_id", "sessions", "other")
        .agg(F.count("*").alias("shared_sessions"))
        .withColumn("similarity", F.col("shared_sessions") / (F.col("sessions") + F.col("other.sessions") - F.col("shared_sessions")))
        .withColumn("related_artist_id", F.col("other.artist_id"))
    )
    best = Window.partitionBy("artist_id").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "related_artist_id")
    return (
        pairs.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("artist_id", "rank", "related_artist_id", "similarity", "shared_sessions")
    )
