"""Artist identity clusters: artist ids that probably denote one artist.

Two ids are linked when they share a normalized artist name, or when both have
a song with the same normalized title and the same whole-second duration.
Clusters are the connected components of these links.

* Links are star edges: every member of a group is linked to the group's
  smallest id, so a group of n ids gives n - 1 edges, never all n^2 pairs.
* Clusters come from `components`, which keeps only edges between its rounds.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from playmart.functions.numbers import truncate_decimal
from playmart.functions.text import one_blank
from playmart.operators.components import connected_components


@pandas_udf(StringType())
def _nfc_casefold(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition and case folding, per Arrow batch."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).casefold())


def normalized(text: Column) -> Column:
    """NFC, case folding, trimming and inner white space collapsed to one blank."""
    return one_blank(_nfc_casefold(text))


def _normalize_distinct(df: DataFrame, column: str) -> DataFrame:
    """Normalize each distinct value once (the Python step sees distinct text only)."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.select(column, normalized(F.col(column)).alias(f"{column}_key"))


def _star_edges(members: DataFrame, key: str) -> DataFrame:
    """Edges from every id of a key's group to the group's smallest id."""
    hubs = members.groupBy(key).agg(F.min("artist_id").alias("hub"))
    return (
        members.join(hubs, key)
        .where(F.col("artist_id") != F.col("hub"))
        .select(F.col("artist_id").alias("src"), F.col("hub").alias("dst"))
    )


def identity_links(catalog: DataFrame) -> DataFrame:
    """Links between artist ids; no link is given in both directions."""
    names = _normalize_distinct(catalog, "artist_name")
    titles = _normalize_distinct(catalog, "title")
    by_name = catalog.select("artist_id", "artist_name").distinct().join(names, "artist_name")
    whole = truncate_decimal(F.col("duration").cast("decimal(38,18)"), 0)
    by_song = (
        catalog.select("artist_id", "title", whole.alias("whole_duration"))
        .where(F.col("whole_duration").isNotNull())
        .distinct()
        .join(titles, "title")
        .select("artist_id", F.struct("title_key", "whole_duration").alias("song_key"))
        .distinct()
    )
    return _star_edges(by_name.select("artist_id", "artist_name_key"), "artist_name_key").unionByName(
        _star_edges(by_song, "song_key")
    )


def artist_identity_clusters(catalog: DataFrame) -> DataFrame:
    """One row per artist id: its cluster (smallest id of its component) and size."""
    nodes = catalog.select(F.col("artist_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    # An artist without links is a component of its own: an edge to itself.
    components = connected_components(
        identity_links(catalog).union(nodes.select("id", F.col("id").alias("same")))
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
