"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are leaves. Within each group, runs of `FANOUT` neighbouring nodes
become their parent until one node is left, the group's root; the group
roots, in group order, are joined into one root in the same way.

Every level is one table with a row per node. Windows over stretches of a
level look a fixed number of rows back and ahead; masked by a node's slot in
its run and by the run's length, these columns are the node's siblings. The
first child of each run hashes the parent. A group of any size is dealt over
many stretches, and each level has a sixteenth of the rows of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import settled

FANOUT = 16
STRETCH = 256 * FANOUT  # nodes that one window partition holds; whole runs only
NO_STEPS = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """Hex SHA-256 of the values, each as '-' if null, else its UTF-8 length, ':' and its text."""
    texts = (v.cast("string") for v in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that `leaf` leads to, given its siblings on every level."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def siblings_digest(steps: Column) -> Column:
    """Hex SHA-256 of all siblings' digests, from the leaf's run up to the root's children."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s.left, s.right)), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """(row, grp, digest, position, n): places from 0 in each group by `place`, and the group's size.

    Rows are range-partitioned and sorted, so that a row's place follows from
    its place in its partition and the sizes of earlier ones.
    """
    order = ["grp", "place", "digest"]
    at = settled(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    parts = at.groupBy("grp", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("grp")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("grp").alias("of"), "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    joined = at.withColumn("in", part).join(starts, F.col("grp").eqNullSafe(F.col("of")) & (F.col("in") == F.col("part")))
    return joined.select("row", "grp", "digest", (F.col("at") + F.col("shift")).alias("position"), "n")


def _with_siblings(level: DataFrame) -> DataFrame:
    """`level` without single nodes, plus `left` and `right`: the digests of a node's siblings, joined."""
    window = Window.partitionBy("grp", F.floor(F.col("position") / STRETCH)).orderBy("position")
    slot = F.col("position") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("n") - F.col("position") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, FANOUT)]
    return level.where("n > 1").withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _parents(level: DataFrame) -> DataFrame:
    first = _with_siblings(level).where(F.col("position") % FANOUT == 0)
    return first.select(
        "grp", F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        F.floor(F.col("position") / FANOUT).alias("position"), F.ceil(F.col("n") / FANOUT).alias("n"))


def _with_steps(level: DataFrame, above: DataFrame | None) -> DataFrame:
    """`level` plus `root` and `steps`, the siblings from each node up to the root of its group."""
    single = level.where("n = 1").withColumns({"root": F.col("digest"), "steps": F.array().cast(NO_STEPS)})
    if above is None:
        return single
    parents = above.select(F.col("grp").alias("of"), F.col("position").alias("parent"), "root", F.col("steps").alias("further"))
    run = F.floor(F.col("position") / FANOUT)
    joined = _with_siblings(level).withColumn("run", run).join(parents, F.col("grp").eqNullSafe(F.col("of")) & (F.col("run") == F.col("parent")))
    steps = F.concat(F.array(F.struct("left", "right")), "further")
    return joined.withColumn("steps", steps).select(*single.columns).union(single)


def _proved(leaves: DataFrame) -> DataFrame:
    """(row, grp, digest, root, steps) of `leaves` (row, grp, place, digest), one tree for each grp."""
    levels = [_numbered(leaves)]
    most = levels[0].agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(settled(_parents(levels[-1])))
        most = -(-most // FANOUT)
    above = None
    for level in reversed(levels):
        above = _with_steps(level, above)
    return above.select("row", "grp", "digest", "root", "steps")


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """`rows` plus subroot, root and steps.

    `leaf` names the column with each row's digest. Leaves are ordered by
    `order` within `group`, and groups by value, nulls first in both; rows
    that tie are ordered by their digest, so reruns give the same root.
    `subroot` is the root of the row's group, `root` that of all groups, and
    `steps` holds the siblings on the way to it: `fold(leaf, steps)` is the
    root if neither the row nor its place has changed. A single row is its
    own root and has no steps. Columns named like the new ones are replaced;
    an empty table gives an empty manifest.
    """
    kept = rows.drop("subroot", "root", "steps")
    leaves = kept.select(F.struct(*kept.columns).alias("row"), F.col(group).alias("grp"), F.col(order).alias("place"), F.col(leaf).alias("digest"))
    own = _proved(leaves)
    subroots = own.select("grp", "root").distinct()
    top = _proved(subroots.select(F.struct("grp").alias("row"), F.lit(0).alias("grp"), F.col("grp").alias("place"), F.col("root").alias("digest")))
    top = top.select(F.col("row.grp").alias("of"), F.col("root").alias("whole"), F.col("steps").alias("last"))
    joined = own.join(top, F.col("grp").eqNullSafe(F.col("of")))
    return joined.select("row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("steps", "last").alias("steps"))
