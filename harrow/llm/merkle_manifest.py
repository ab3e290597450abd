"""A Merkle manifest of a table: one digest for every row, every group of rows and the whole table.

Digests are lower-case hex SHA-256. A row's leaf covers its fields: ``-`` for null, else
the length in UTF-8 bytes, a colon and the value. The rows of a group, in order, are the
lowest level of its tree. While a level has more than one node, every ``fanout``
consecutive nodes are hashed together (the last run may be shorter, even a single node).
What remains is the group's subroot, and the subroots, in order of their group, give the
root in the same way. The siblings on the way up are enough to check a single row against
the root.

Every level is a window over rows that stay where they are: a node is kept in the row of its
first leaf, so its siblings lie a fixed number of rows before and after. ``LEVELS``
levels at a time are built in blocks of neighbouring rows; the blocks' digests are the lowest
level of the next round. No task ever holds a group, only a block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harrow.operators.indexing import index_rows
from harrow.plans.workspace import checkpoint_root

#: Levels built in one round; with two nodes to a run, a block holds 1,024 rows.
LEVELS = 10
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row's fields, in order."""
    texts = [f.cast("string") for f in fields]
    coded = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*coded), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``path`` (siblings from the lowest level up) and ``top`` (what remains) to every node.

    ``nodes`` has ``tree``, ``place`` (0, 1, ... within the tree), ``size`` (nodes of the
    tree) and ``digest``; other columns are carried along.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = 0
    while fanout**levels < largest and levels < LEVELS:
        levels += 1
    block_rows = fanout**levels
    window = Window.partitionBy("tree", "block").orderBy("place")
    rows = nodes.withColumns({"block": F.floor(F.col("place") / F.lit(block_rows)), "node": F.col("digest")})
    steps = []
    for level in range(levels):
        width = fanout**level  # leaves below a full node
        number = F.floor(F.col("place") / F.lit(width))
        slot = number % fanout
        left_over = F.ceil(F.col("size") / F.lit(width))  # nodes of the tree on this level
        run = F.least(F.lit(fanout), left_over - number + slot)
        before = [F.when(slot >= k, F.lag("node", k * width).over(window)) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("node", k * width).over(window)) for k in range(1, fanout)]
        joined = lambda digests: F.concat(*[F.coalesce(d, F.lit("")) for d in digests])
        siblings = F.struct(joined(before).alias("before"), joined(after).alias("after"))
        own = (F.col("place") % width == 0) & (left_over > 1)
        steps.append(f"run_{level}")
        rows = rows.withColumn(steps[-1], F.when(own, siblings))
        parent = F.when(own & (slot == 0), F.sha2(F.concat("node", F.col(steps[-1])["after"]), 256))
        rows = rows.withColumn("node", F.when(left_over > 1, parent).otherwise(F.col("node")))
    # A row shares the siblings of the nearest row before it that stands for a node of the level.
    shared = [F.last(s, ignorenulls=True).over(window) for s in steps]
    path = F.array_compact(F.array(*shared)) if steps else F.array().cast(PATH)
    rows = rows.withColumns({"path": path.cast(PATH), "top": F.first("node").over(window)}).drop("node", *steps)
    if block_rows >= largest:
        return rows.drop("block")
    blocks = rows.where(F.col("place") % block_rows == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / F.lit(block_rows)).alias("size"), F.col("top").alias("digest")
    )
    above = climb(blocks.checkpoint(), fanout).select(
        "tree", F.col("place").alias("block"), F.col("path").alias("path_above"), F.col("top").alias("top_above")
    )
    return rows.join(above, ["tree", "block"]).withColumns(
        {"path": F.concat("path", "path_above"), "top": F.col("top_above")}
    ).drop("block", "path_above", "top_above")


def manifest(
    rows: DataFrame,
    fields: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    received: Mapping[str, str] | None = None,
    fanout: int = 2,
) -> DataFrame:
    """One row for each input row: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` and what the received copy gives.

    ``received`` names, for some of the fields, the column that holds the value as it arrived
    in a copy of the table; ``folded_root`` is the root that follows from these values and the
    original siblings, and ``verified`` tells whether it is the true root. ``proof_sha256``
    is the digest of all siblings, level by level.

    Rows of a group are ordered by id, a missing id first, rows of one id by their leaf; equal
    rows have equal leaves but places of their own. Groups are ordered by their UTF-8 bytes, a
    missing one first. A lone row's leaf is its group's subroot, a lone subroot the root. An
    empty table gives no rows. Other columns are ignored.
    """
    checkpoint_root(rows.sparkSession)
    arrived = {**{f: f for f in fields}, **(received or {})}
    leaves = rows.select(
        F.col(id_col).alias("doc_id"),
        F.col(group_col).alias("group"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest([F.col(arrived[f]) for f in fields]).alias("arrived"),
    ).checkpoint()
    ordered = index_rows(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("doc_id"), F.asc("digest")], "row")
    groups = ordered.groupBy("group").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = index_rows(groups, [F.asc_nulls_first("group")], "tree")
    placed = ordered.join(trees, ordered["group"].eqNullSafe(trees["group"])).select(
        "tree", (F.col("row") - F.col("first")).alias("place"), "size", "digest", "doc_id", "arrived"
    )
    climbed = climb(placed, fanout).checkpoint()
    subroots = climbed.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).alias("size"), F.col("top").alias("digest")
    )
    roots = climb(subroots, fanout).select(
        F.col("place").alias("tree"), F.col("path").alias("path_above"), F.col("top").alias("root")
    )
    path = F.concat("path", "path_above")
    siblings = F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")
    found = climbed.join(roots, "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("arrived"), path).alias("folded_root"),
        path.alias("path"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
