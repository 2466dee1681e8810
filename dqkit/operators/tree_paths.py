"""Comparing the parent paths of two versions of a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqkit.sources.sinks import workspace


def linked(nodes: DataFrame) -> DataFrame:
    """``id, parent`` with a null parent wherever it is not itself a node."""
    ids = nodes.select(F.col("id").alias("known"))
    return nodes.join(ids, F.col("parent") == F.col("known"), "left").select("id", F.col("known").alias("parent"))


def nearest_marked(nodes: DataFrame) -> DataFrame:
    """For every node the nearest one marked, looking from itself up: ``id, marked, rooted``.

    ``nodes`` has ``id``, ``parent`` (a node or null) and ``mark`` (whether it
    is marked). ``rooted`` is false for nodes whose parent links end in a loop.
    Every round joins the nodes still climbing to the node they have reached,
    which doubles the distance covered. Nodes in a loop climb until they have
    covered as many links as there are nodes. Rounds are checkpointed, so a lost
    executor costs one of them.
    """
    workspace(nodes.sparkSession)  # sets a checkpoint folder where the session has none
    # `up` is the next node to look at, null above a root.
    state = nodes.select("id", F.col("parent").alias("up"), F.when(F.col("mark"), F.col("id")).alias("marked")).checkpoint()
    covered, count = 1, state.count()
    while covered < 2 * count and not state.where("up IS NOT NULL").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("marked").alias("above"))
        climbed = state.where("up IS NOT NULL").join(above, "up").select("id", F.col("further").alias("up"), F.coalesce("marked", "above").alias("marked"))
        state, covered = state.where("up IS NULL").union(climbed).checkpoint(), 2 * covered
    return state.select("id", "marked", F.col("up").isNull().alias("rooted"))


def root_paths(nodes: DataFrame) -> DataFrame:
    """``id, path``: the ids from the root down to each node; nodes must not loop.

    Each round puts the piece of path that the node above has gathered in front
    of a node's own, so pieces double in length.
    """
    state = nodes.select("id", F.col("parent").alias("up"), F.array("id").alias("path")).checkpoint()
    while not state.where("up IS NOT NULL").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("path").alias("above"))
        climbed = state.where("up IS NOT NULL").join(above, "up").select("id", F.col("further").alias("up"), F.concat("above", "path").alias("path"))
        state = state.where("up IS NULL").union(climbed).checkpoint()
    return state.select("id", "path")


def path_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Nodes whose path from the root differs between two trees: ``object_id, source_path, target_path, moved_node``.

    Both sides have a distinct ``id`` and its ``parent``; a parent that is not a
    node of the same side makes a root. The path of a node whose links loop is
    null, and two null paths do not differ. ``moved_node`` is the first node,
    from the id itself upwards, whose parents differ. Nodes found on one side
    only are left out.
    """
    source, target = linked(source), linked(target)
    both = source.join(target.select("id", F.col("parent").alias("other")), "id")
    moved = both.where(~F.col("parent").eqNullSafe(F.col("other"))).select("id", F.lit(True).alias("moved"))

    def side(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        marked = nodes.join(moved, "id", "left").select("id", "parent", F.col("moved").isNotNull().alias("mark"))
        nearest = nearest_marked(marked)
        return nearest, root_paths(nodes.join(nearest.where("rooted"), "id", "left_semi"))

    # Below the first node that moved, both sides have the same parents: either side finds it.
    (nearest, source_paths), (_, target_paths) = side(source), side(target)
    changed = both.select("id").join(nearest.where("marked IS NOT NULL"), "id").select("id", F.col("marked").alias("moved_node"))
    paths = changed.join(source_paths.withColumnRenamed("path", "source_path"), "id", "left").join(target_paths.withColumnRenamed("path", "target_path"), "id", "left")
    return paths.where("source_path IS NOT NULL OR target_path IS NOT NULL").select(F.col("id").alias("object_id"), "source_path", "target_path", "moved_node")
