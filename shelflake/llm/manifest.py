"""A Merkle manifest: one digest for a whole dataset, and a short proof for each record in it.

The records of each group form a tree in which every run of ``ARITY`` neighbours has
one parent; the groups' digests form a last tree above them. A record's proof is
the digests beside its way up. Whoever holds the root can check a record without the others.

A record's rank within its group, written in base ``ARITY``, says where it goes. Ranks are
split into blocks, and within a block the digits are grouped away one after the
other, last digit first, each grouping nesting the nodes below it. Unfolding the nested
block again gives every record the siblings it has passed. The way
from a block to the root comes in as one more row of the block's own groups,
so nothing is joined to emit proofs. A block has a bounded size, however large its group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.staging import new_run_dir, stage

ARITY = 3
BLOCK_LEVELS = 4  # each level adds a nested loop to the code that Spark compiles for a block
BLOCK = ARITY ** BLOCK_LEVELS
DIGITS = [f"digit{i}" for i in range(BLOCK_LEVELS)]
ADDED = ("subroot", "root", "siblings")


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def record_digest(*values: Column) -> Column:
    """One digest of several values, each with its length in bytes, so that no two records read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to past its siblings; equal to the true root only for the true record."""
    return F.aggregate(siblings, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def _ranked(rows: DataFrame, order: list[str], run_dir: str, name: str) -> DataFrame:
    """Add ``at``, the place within the row's ``tree`` from 0, and ``n``, the tree's number of rows.

    Rows are sorted over all tasks; a row's place is its distance from the
    first row of its tree in the same task, and what earlier tasks hold of the tree.
    """
    rows = stage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("row", F.monotonically_increasing_id()), run_dir, f"{name}-sorted")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    tasks = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("tree", "task", F.sum("rows").over(tree).alias("n"),
                         (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    ranked = rows.join(tasks, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift"))
    return stage(ranked.select("tree", "n", "at", "digest", "item"), run_dir, f"{name}-ranked")


def _blocks(nodes: DataFrame, above: DataFrame | None = None, nested: bool = False) -> DataFrame:
    """One row per tree and block: its digest and, if ``nested``, all nodes ``below`` it and its way ``above``."""
    digits = [(F.floor(F.col("at") / ARITY ** i) % ARITY).alias(d) for i, d in enumerate(DIGITS)]
    rows = nodes.select("tree", F.floor(F.col("at") / BLOCK).alias("block"), *digits, "n", "digest",
                        F.col("item").alias("below"))
    if above is not None:
        rows = rows.unionByName(above, allowMissingColumns=True)
    elif nested:
        rows = rows.withColumn("above", F.lit(None).cast(ABOVE))
    rows = rows.repartition("tree", "block")
    kept = ["below"] if nested else []
    for i, digit in enumerate(DIGITS):
        node = F.when(F.col("digest").isNotNull(), F.struct(digit, "digest", *kept))
        grouped = rows.groupBy("tree", "block", *DIGITS[i + 1:]).agg(
            F.sort_array(F.collect_list(node)).alias("below"), F.max("n").alias("n"),
            *([F.first("above", ignorenulls=True).alias("above")] if nested else []))
        # A level with a single node is the top of its tree.
        joined = F.when(F.col("n") > ARITY ** i, digest(F.array_join("below.digest", ""))).otherwise(F.col("below.digest")[0])
        rows = grouped.withColumn("digest", F.when(F.size("below") > 0, joined))
    return rows


ABOVE = "struct<subroot:string,root:string,siblings:array<struct<left:string,right:string>>>"


def _unfolded(blocks: DataFrame) -> DataFrame:
    """One row per node at the bottom of nested blocks: ``tree``, ``item`` and its whole way ``above``."""
    own = F.struct(F.coalesce("above.subroot", "digest").alias("subroot"), F.coalesce("above.root", "digest").alias("root"))
    rows = blocks.select("tree", "n", "below", own.alias("top"), F.coalesce(
        "above.siblings", F.array().cast("array<struct<left:string,right:string>>")).alias("siblings"))
    for i in reversed(range(BLOCK_LEVELS)):
        rows = rows.select("tree", "n", "top", "siblings", F.col("below.digest").alias("run"),
                           F.posexplode("below").alias("place", "node"))
        beside = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("place")), "").alias("left"),
                          F.array_join(F.slice("run", F.col("place") + 2, F.lit(ARITY)), "").alias("right"))
        way = F.when(F.col("n") > ARITY ** i, F.concat(F.array(beside), "siblings")).otherwise(F.col("siblings"))
        rows = rows.select("tree", "n", "top", way.alias("siblings"), F.col("node.below").alias("below"))
    return rows.select("tree", F.col("below").alias("item"), F.struct("top.*", "siblings").alias("above"))


class _Trees:
    """Trees over the rows of ``ranked``, and the levels of blocks above them."""

    def __init__(self, ranked: DataFrame, run_dir: str, name: str):
        self.run_dir, self.name, self.levels = run_dir, name, [ranked]
        while (self.levels[-1].agg(F.max("n")).first()[0] or 0) > BLOCK:
            tops = _blocks(self.levels[-1]).select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"),
                                                   "digest", F.struct(F.col("block").alias("at")).alias("item"))
            self.levels.append(stage(tops, run_dir, f"{name}-{len(self.levels)}"))

    def digests(self) -> DataFrame:
        """``tree`` and ``digest`` of every whole tree."""
        return _blocks(self.levels[-1]).select("tree", "digest")

    def ways(self, above: DataFrame | None = None) -> DataFrame:
        """``tree``, ``item`` and ``above`` of every row; ``above`` has what lies over each tree."""
        for level in reversed(self.levels):
            found = _unfolded(_blocks(level, above, nested=True))
            if level is not self.levels[0]:
                above = stage(found.select("tree", F.col("item.at").alias("block"), "above"), self.run_dir,
                              f"{self.name}-above-{self.levels.index(level)}")
        return found


def with_proofs(records: DataFrame, group_column: str, order_column: str, leaf_column: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``siblings`` to records that have their digest in ``leaf_column``.

    Within a group, records are ordered by ``order_column``, nulls first, and equal ones by their digest; groups by
    the bytes of their name, with the group of null names first. ``siblings`` holds, from the
    record up to the root, the joined digests ``left`` and ``right`` of it. Columns of the added names
    are replaced. No records stay no records.
    """
    run_dir = new_run_dir(records.sparkSession, "manifest")
    group = F.col(group_column).cast("string")
    item = F.struct(*(c for c in records.columns if c not in ADDED))
    leaves = stage(records.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
                                  F.col(order_column).alias("place"), F.col(leaf_column).alias("digest"), item.alias("item")),
                   run_dir, "leaves")
    groups = _Trees(_ranked(leaves, ["place", "digest"], run_dir, "records"), run_dir, "records")
    tops = stage(groups.digests().select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("group")).alias("item")),
                 run_dir, "groups")
    over = _Trees(_ranked(tops.withColumn("place", F.col("item.group")), ["place"], run_dir, "groups"), run_dir, "groups")
    above = over.ways().select(F.col("item.group").alias("tree"), F.lit(0).cast("long").alias("block"), F.struct(
        F.lit(None).cast("string").alias("subroot"), F.col("above.root"), F.col("above.siblings")).alias("above"))
    return groups.ways(stage(above, run_dir, "above-groups")).select("item.*", *(F.col(f"above.{c}") for c in ADDED))
