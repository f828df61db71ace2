"""A Merkle manifest of a dataset: one root for all rows, and for each row the digests that tie it to the root.

The rows of a partition, such as a language, are the leaves of a tree in which
every ``WIDTH`` neighbours have one parent; the partitions' roots are joined in
the same way. A block of BLOCK neighbouring nodes keeps each level of its part of
the tree as one string of hexadecimal digests. Parents are the hashes of
substrings of fixed width, and what stands to the left and right of a node in
its substring are its siblings. The blocks' tops are nodes of the next round, so
each round handles a table BLOCK times smaller than the one before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.sampling import add_positions
from tablewright.session import ensure_checkpoint_dir

WIDTH = 8
BLOCK = WIDTH * WIDTH
HEX = 64


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf gives together with its siblings; it differs from the true one if the row was changed."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _parents(level: Column) -> Column:
    run = WIDTH * HEX
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(runs, lambda r: F.sha2(F.substring(level, r * run + 1, F.lit(run)), 256)), "")


def _siblings(level: Column, node: Column) -> Column:
    """Left and right siblings of the level's node with this number; null where the level is a single, finished node."""
    place = node % WIDTH
    return F.struct(F.substring(level, (node - place) * HEX + 1, place * HEX).alias("left"),
                    F.substring(level, (node + 1) * HEX + 1, (WIDTH - 1 - place) * HEX).alias("right"))


def _climb(nodes: DataFrame, own: list[str], above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, at, own columns, siblings, tops) of every node.

    ``nodes`` has (tree, at, n, hash): nodes 0 to n - 1 of each tree. ``above`` takes
    the finished trees' roots as (tree, hash) and returns (tree, siblings, tops),
    where ``tops`` lists the roots from there on.
    """
    members = F.sort_array(F.collect_list(F.struct("at", "hash", *own)))
    blocks = (nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "n").agg(members.alias("members"))
              .withColumn("level0", F.array_join("members.hash", ""))
              # A tree that is down to one node is finished; in a larger tree even a single last node gets a parent.
              .withColumn("done0", F.col("n") == 1)
              .withColumn("level1", F.when(F.col("done0"), F.col("level0")).otherwise(_parents(F.col("level0"))))
              .withColumn("done1", F.col("n") <= WIDTH)
              .withColumn("level2", F.when(F.col("done1"), F.col("level1")).otherwise(_parents(F.col("level1"))))
              .checkpoint())
    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("level2").alias("hash"))
    if tops.where("n > 1").isEmpty():
        upper = above(tops.select("tree", "hash")).withColumn("block", F.lit(0).cast("bigint"))
    else:
        upper = _climb(tops, [], above).withColumnRenamed("at", "block")
    upper = upper.select("tree", "block", F.col("siblings").alias("above"), "tops")

    def placed(m: Column) -> Column:
        node = (m["at"] % BLOCK).cast("int")
        levels = F.array(F.when(~F.col("done0"), _siblings(F.col("level0"), node)),
                         F.when(~F.col("done1"), _siblings(F.col("level1"), F.floor(node / WIDTH).cast("int"))))
        return F.struct(m["at"].alias("at"), *[m[c].alias(c) for c in own],
                        F.concat(F.array_compact(levels), F.col("above")).alias("siblings"))

    return (blocks.join(upper, ["tree", "block"])
            .select("tree", "tops", F.explode(F.transform("members", placed)).alias("m")).select("tree", "m.*", "tops"))


def merkle_manifest(rows: DataFrame, part: str, order: str, leaf: str, keep: Sequence[str] = ()) -> DataFrame:
    """(part, order, leaf, keep columns, siblings, subroot, root) of every row.

    ``leaf`` holds the rows' digests. The leaves of each part stand by ``order``,
    equal ones by digest, nulls first; null is a part of its own, and parts stand by
    their value. ``siblings`` lists (left, right) for each level up to the root.
    Repeated rows are leaves of their own, a lone leaf is its part's subroot, and an
    empty table gives an empty one. Other columns are not read.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = [order, leaf, *keep]
    own = [f"own{i}" for i in range(len(names))]
    narrow = rows.select(F.col(f"`{part}`").alias("part"), *[F.col(f"`{c}`").alias(o) for c, o in zip(names, own)]).checkpoint()
    placed = add_positions(narrow, [F.asc_nulls_first("part"), F.asc_nulls_first("own0"), F.asc("own1")], "place")
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    parts = add_positions(parts, [F.asc_nulls_first("part")], "tree").withColumnRenamed("part", "of").checkpoint()
    leaves = (placed.join(parts, F.col("part").eqNullSafe(F.col("of")))
              .select("tree", (F.col("place") - F.col("first")).alias("at"), "n", F.col("own1").alias("hash"), *own))

    def join_parts(subroots: DataFrame) -> DataFrame:
        """The same tree over the parts' roots, whose own root is that of the dataset."""
        n = subroots.count()
        nodes = subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(n).alias("n"), "hash",
                                F.col("hash").alias("subroot"))
        none = F.array().cast("array<struct<left: string, right: string>>")
        found = _climb(nodes, ["subroot"], lambda root: root.select("tree", none.alias("siblings"), F.array("hash").alias("tops")))
        return found.select((F.col("at") + 1).alias("tree"), "siblings", F.concat(F.array("subroot"), "tops").alias("tops"))

    return (_climb(leaves, own, join_parts).join(parts.select("tree", "of"), "tree")
            .select(F.col("of").alias(part), *[F.col(o).alias(c) for o, c in zip(own, names)], "siblings",
                    F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root")))
