"""Joins on a key that holds half of all rows."""

from pyspark.sql import functions as F

from playmart.operators.hot_keys import join_in_parts

from helpers import rows, same_multiset


def test_rows_of_a_hot_key_are_spread_over_tasks(spark):
    plays = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500).alias("user"), "id")
    facts = spark.range(300).select(F.col("id").alias("user"), (F.col("id") * 2).alias("since"))
    joined = join_in_parts(plays, facts, "user")
    assert same_multiset(rows(joined.select("user", "id", "since")), rows(plays.join(facts, "user")))
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for name, value in zip(before, ("16", "false", "-1")):
        spark.conf.set(name, value)
    try:
        sizes = [row[1] for row in join_in_parts(plays, facts, "user").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(sizes) == 16 and max(sizes) < 4 * sorted(sizes)[8]
