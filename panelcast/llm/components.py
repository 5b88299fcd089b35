"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize, work_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    In each step every node points its larger neighbours, then its smaller
    ones, to the smallest node it knows. Paths shrink by a constant factor, so
    the number of steps grows with the logarithm of the longest path, and the
    table never holds more rows than there are links. Each step is stored in
    the session's shared work folder. Links of a node to itself, repeated
    links and links with a null end add nothing.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return materialize(df, work_path(spark, "links"))

    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b"))
        links = stored(links.join(least, "a").select(ends.alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        single = links.groupBy("a").count().where("count > 1").isEmpty()
        if single and links.select("a").intersect(links.select("b")).isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
