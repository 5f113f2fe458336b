"""Merkle manifest of a table: one root that vouches for every row, with proofs.

Rows are hashed to leaves and ordered within their group (a language, say).
Every FANOUT consecutive nodes share a parent. Conditional aggregates spread a
parent's children into one column for each slot; the columns joined together
are hashed to the parent, and all but a child's own are its siblings. The
groups' roots are joined into one root in the same way.

Whoever holds the root can check a single row: hashing it up along its
siblings must lead to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import session

#: Children of each node.
FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]

PATH = "array<struct<left: string, right: string>>"


def leaf(*fields: str | Column) -> Column:
    """Hash of a row's fields, in order; a null differs from any text."""
    text = lambda c: (F.col(c) if isinstance(c, str) else c).cast("string")
    parts = [F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in fields]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf leads to along its siblings."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof(path: str | Column = "path") -> Column:
    """Hash of all siblings along a path, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the number of the row in its group from 0.

    Rows are sorted over all partitions, each partition's are numbered, and
    what the earlier partitions hold of the group is added; so a group may be
    of any size.
    """
    number = F.monotonically_increasing_id()
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    numbered = session.materialize(spread.withColumns({"part": F.shiftright(number, 33), "row": number}), "manifest")
    runs = numbered.groupBy(group, "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        F.col(group).alias("_group"), F.col("part").alias("_part"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(group)).alias("size"),
    )
    same = numbered[group].eqNullSafe(offsets["_group"]) & (numbered["part"] == offsets["_part"])
    return numbered.join(offsets, same).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift", "_group", "_part")


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes`` (grp, place, size, hash), of groups with more than one."""
    slot = F.pmod("place", F.lit(FANOUT))
    spread = nodes.where("size > 1").groupBy("grp", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.ceil(F.max("size") / FANOUT).alias("size"), *[F.max(F.when(slot == i, F.col("hash"))).alias(s) for i, s in enumerate(SLOTS)]
    )
    return spread.withColumn("hash", F.sha2(F.concat_ws("", *SLOTS), 256))


def _with_paths(nodes: DataFrame, levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """``nodes`` with the ``path`` to the root; ``top`` has that of each group's root (grp, path)."""
    above = None
    for level in [*reversed(levels), nodes]:
        # A group's last node has its path from the top, all others from their parents.
        done = level.alias("n").join(top.alias("t"), F.col("n.grp").eqNullSafe(F.col("t.grp")) & (F.col("n.size") == 1)).select("n.*", "t.path")
        if above is not None:
            own = F.pmod("n.place", F.lit(FANOUT))
            side = lambda keep: F.concat_ws("", *[F.when(keep(own, i), F.col(f"p.{s}")) for i, s in enumerate(SLOTS)])
            step = F.struct(side(lambda own, i: own > i).alias("left"), side(lambda own, i: own < i).alias("right"))
            inner = level.where("size > 1").alias("n").join(
                above.alias("p"),
                F.col("n.grp").eqNullSafe(F.col("p.grp")) & (F.floor(F.col("n.place") / FANOUT) == F.col("p.place")),
            )
            done = done.unionByName(inner.select("n.*", F.concat(F.array(step), "p.path").alias("path")))
        above = done
    return above


def _tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` and the root of each group (grp, hash)."""
    levels, roots = [], nodes.where("size = 1")
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(session.materialize(_parents(levels[-1] if levels else nodes), "manifest"))
        roots = roots.select("grp", "hash").unionByName(levels[-1].where("size = 1").select("grp", "hash"))
        size = -(-size // FANOUT)
    return levels, roots.select("grp", "hash")


def seal(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` (of the table) and ``path``.

    ``leaf`` names the column with each row's hash. Rows are ordered by
    ``order`` within ``group``, nulls first; rows with the same place in that
    order by their hashes, so row order does not matter. ``path`` holds the
    hashes left and right of the row's node on each level, from the leaf to
    the root: see `fold` and `proof`. All columns are kept; an empty table
    gives no rows.
    """
    kept = rows.select(F.struct("*").alias("kept"), F.col(group).alias("grp"), F.col(order).alias("ord"), F.col(leaf).alias("hash"))
    nodes = _placed(kept, "grp", ["ord", "hash"]).drop("ord")
    levels, roots = _tree(nodes)
    roots = session.materialize(roots, "manifest")

    # The groups' roots are the leaves of one more tree, ordered by the groups' names.
    crowns = _placed(roots.select(F.lit(0).alias("grp"), F.col("grp").alias("name"), "hash"), "grp", ["name"])
    upper, root = _tree(crowns)
    start = root.select("grp", F.array().cast(PATH).alias("path"))
    whole = root.first()
    crowned = _with_paths(crowns, upper, start).select(
        F.col("name").alias("grp"), F.col("hash").alias("subroot"), F.lit(whole and whole["hash"]).cast("string").alias("root"), "path"
    )
    crowned = session.materialize(crowned, "manifest")

    proved = _with_paths(nodes, levels, crowned.select("grp", "path")).alias("n")
    return proved.join(crowned.drop("path").alias("c"), F.col("n.grp").eqNullSafe(F.col("c.grp"))).select(
        "n.kept.*", "c.subroot", "c.root", "n.path"
    )
