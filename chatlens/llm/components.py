"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.plans.common import materialize
from chatlens.session import output_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that an edge ``src, dst`` touches.

    ``component`` is the smallest node that can be reached. Edges with a null
    end and loops join nothing. Every round links each node's neighbours to the
    smallest of them, first upwards and then downwards, which at least halves
    long chains; the rounds end when no link moves. The sizes of tasks do not
    depend on how many edges a node has: minima are aggregated before the
    shuffle, and Spark splits the joins where one node has very many edges.
    """
    folder = output_dir(edges.sparkSession, "components")
    ends = edges.where("src is not null and dst is not null and src <> dst")
    links = materialize(ends.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(), f"{folder}/0")
    state, round_no = None, 0
    while state != (state := _digest(links)):
        round_no += 1
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(low, "a").where("b > m").select("b", "m").union(low)
        links = materialize(down.toDF("a", "b").distinct(), f"{folder}/{round_no}")
    roots = links.select("b", F.col("b").alias("root")).distinct()
    return links.union(roots).toDF("node", "component")


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)
