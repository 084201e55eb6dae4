"""Deliveries of log and song records in any order, with a fact table that is always up to date.

A play is looked up among the songs that have arrived so far. Songs may arrive after
their plays, so each delivery also mends the plays already stored that it has songs for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import star
from playmart.plans.warehouse import Warehouse
from playmart.sources.staging import stage_events, stage_songs

SONG_GROUPS = 64

# Tasks that look up the plays of one song. Its plays all lie in one partition of the fact, and
# what a single task hands over for a partition can't be split again when that is written.
SONG_PARTS = 16


def store_by_song(warehouse: Warehouse, groups: int = SONG_GROUPS) -> None:
    """Let the next reset create the tables that `absorb_delivery` needs.

    Log records and plays lie in partitions named <song group>-<delivery>: equal names
    of artist and song are in one of `groups` groups. Songs lie in a partition per delivery.
    """
    group = f"pmod(xxhash64(artist, song), {groups})"
    warehouse.store_in_partitions("staging_events", "part", "string", f"concat({group}, '-', delivery)")
    warehouse.store_in_partitions("fct_songplays", "part", "string", "part")
    warehouse.store_in_partitions("staging_songs", "delivery", "string", "delivery")


def absorb_delivery(
    warehouse: Warehouse, delivery: str, event_records: DataFrame | None = None, song_records: DataFrame | None = None
) -> None:
    """Stage a delivery and bring the stored fact up to date with it.

    The fact then equals one built from all records delivered so far. Only partitions
    with the delivery's own plays, or with a song group that it has songs for, are
    written anew. A delivery taken in earlier is skipped. One that was stopped is simply
    run again: what it has written is replaced.
    """
    warehouse.add_side_table("deliveries", schemas.struct("delivery STRING"))
    taken = warehouse.table("deliveries")
    if not taken.where(F.col("delivery") == delivery).isEmpty():
        return
    label = F.lit(delivery)
    if event_records is not None:
        warehouse.replace_partitions(stage_events(event_records).withColumn("delivery", label), "staging_events")
    groups = []
    if song_records is not None:
        songs = stage_songs(song_records).withColumn("delivery", label)
        warehouse.replace_partitions(songs, "staging_songs")
        names = songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.lit("").alias("delivery"))
        part = F.expr(warehouse.partitions["staging_events"][2])
        groups = [row[0] for row in names.select(F.substring_index(part, "-", 1)).distinct().collect()]
    # Conditions on the partition alone, so that other partitions aren't read.
    own = F.expr("substr(part, instr(part, '-') + 1)") == delivery
    due = warehouse.table("staging_events").where(own | F.substring_index("part", "-", 1).isin(groups))
    plays = star.build_songplays(due, warehouse.table("staging_songs"), extra=("part",), parts=SONG_PARTS)
    warehouse.replace_partitions(plays, "fct_songplays")
    warehouse.append(warehouse.spark.createDataFrame([(delivery,)], "delivery STRING"), "deliveries")
