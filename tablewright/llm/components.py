"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node with a smaller one in its component; ``root`` is the smallest.

    ``links`` has two columns of one orderable type, in either direction. Nodes
    are pointed at ever smaller neighbours, first those above a node and then those
    below it, until each component is a star; the steps needed grow with the
    logarithm of its size. Each step is stored, so a lost executor repeats one
    step at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint())
    known = None
    while True:
        now = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("h")).first()
        if now == known or not now["n"]:
            return stars
        known = now
        # Nodes above a root move to the smallest node that this root knows.
        least = stars.groupBy("node").agg(F.min("root").alias("least"))
        moved = (stars.join(least.withColumnRenamed("node", "root"), "root", "left")
                 .select("node", F.coalesce("least", "root").alias("root")).distinct())
        # Then a node and its roots are linked to the smallest among them.
        smallest = moved.groupBy("node").agg(F.min("root").alias("least"))
        stars = (moved.join(smallest, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                 .where("node != root").distinct().checkpoint())
