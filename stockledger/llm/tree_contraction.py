"""Sums over all subtrees of a forest of any depth, in a logarithmic number of join rounds.

Climbing level by level takes as many rounds as the tree is deep. Tree contraction
(Miller and Reif 1985) alternates two steps instead. Compress takes out whole
chains of nodes with one child, which pointer doubling follows to their ends.
Rake then takes out all leaves and adds their sums to their parents. Each pair of
steps at least halves the leaves. Afterwards the chains go back in, last first,
and every node gets its total from the end of its chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sharing import written


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """From (node, parent, values) the sums of each node's subtree, itself included: (node, values).

    ``node`` is unique and never null, roots have a null parent, and every other parent is a
    node. Values are bigints and count as 0 where null. An empty tree has no
    totals. Every join has at most one row for each key on both sides, so a node with very
    many children costs no more than others: their sums are added up before any
    shuffle. Each round is written to the session's checkpoint folder, so a lost
    executor costs one round at most.
    """
    passed = {value: f"_passed_{value}" for value in values}  # what a node adds to its parent beyond its own sum
    live = written(tree.select(
        "node", "parent", *[F.coalesce(v, F.lit(0)).cast("bigint").alias(v) for v in values],
        *[F.lit(0).cast("bigint").alias(p) for p in passed.values()],
    ))
    raked, chains = [], []
    while not live.isEmpty():
        children = written(live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("_children"), F.min("node").alias("_child")
        ))
        single = children.where("_children = 1").select("node", "_child")
        chain = _follow(_links(live, single, passed), values)
        live, leaves = _rake(_close(live, single, chain, passed), children, passed)
        chains.append(chain)
        raked.append(leaves)
    if not raked:
        return live.select("node", *values)
    totals = reduce(DataFrame.unionByName, raked)
    for chain in reversed(chains):
        if not chain.isEmpty():
            ends = totals.select(F.col("node").alias("_end"), *[F.col(v).alias(f"_end_{v}") for v in values])
            sums = [(F.col(v) + F.col(f"_end_{v}")).alias(v) for v in values]
            totals = totals.unionByName(written(chain.join(ends, "_end").select("node", *sums)))
    return totals


def _links(live: DataFrame, single: DataFrame, passed: dict[str, str]) -> DataFrame:
    """Nodes with one child: its name as ``_end``, and what the node's total has beyond the child's."""
    below = live.select(F.col("node").alias("_child"), *[F.col(p).alias(f"_below{p}") for p in passed.values()])
    sums = [(F.col(v) + F.col(f"_below{p}")).alias(v) for v, p in passed.items()]
    return live.join(single, "node").join(below, "_child").select("node", F.col("_child").alias("_end"), *sums)


def _follow(links: DataFrame, values: list[str]) -> DataFrame:
    """Double every pointer until all nodes of a chain point at its end."""
    settled, links = [], written(links)
    while not links.isEmpty():
        onward = links.select(
            F.col("node").alias("_end"), F.col("_end").alias("_next"), *[F.col(v).alias(f"_more_{v}") for v in values]
        )
        if settled:  # what a pointer reaches may have settled already
            onward = onward.unionByName(reduce(DataFrame.unionByName, [
                done.select(F.col("node").alias("_end"), F.col("_end").alias("_next"), *[F.col(v).alias(f"_more_{v}") for v in values])
                for done in settled
            ]))
        moved = written(links.join(onward, "_end", "left").select(
            "node", F.coalesce("_next", "_end").alias("_end"),
            *[(F.col(v) + F.coalesce(f"_more_{v}", F.lit(0))).alias(v) for v in values], F.col("_next").isNull().alias("_settled"),
        ))
        settled.append(moved.where("_settled").drop("_settled"))
        links = moved.where("NOT _settled").drop("_settled")
    return reduce(DataFrame.unionByName, settled) if settled else links


def _close(live: DataFrame, single: DataFrame, chain: DataFrame, passed: dict[str, str]) -> DataFrame:
    """The nodes outside chains; the end of a chain takes the place of its top."""
    tops = (
        chain.withColumnsRenamed({v: f"_chain_{v}" for v in passed})
        .join(single.select(F.col("_child").alias("node")), "node", "left_anti")
        .join(live, "node")
        .select(
            F.col("_end").alias("node"), F.col("parent").alias("_above"), F.lit(True).alias("_moved"),
            *[(F.col(f"_chain_{v}") + F.col(p)).alias(f"_new{p}") for v, p in passed.items()],
        )
    )

    def moved(new: str, old: str) -> Column:
        return F.when(F.col("_moved"), F.col(new)).otherwise(F.col(old)).alias(old)

    return live.join(single.select("node"), "node", "left_anti").join(tops, "node", "left").select(
        "node", moved("_above", "parent"), *passed, *[moved(f"_new{p}", p) for p in passed.values()]
    )


def _rake(live: DataFrame, children: DataFrame, passed: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Take out the leaves: (the nodes left, with their leaves' sums added, and the leaves' totals)."""
    marked = written(live.join(children.select("node", "_children"), "node", "left"))
    leaves = marked.where("_children IS NULL")
    given = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        *[F.sum(F.col(v) + F.col(p)).alias(f"_given_{v}") for v, p in passed.items()]
    )
    sums = [(F.col(v) + F.coalesce(f"_given_{v}", F.lit(0))).alias(v) for v in passed]
    left = marked.where("_children IS NOT NULL").join(given, "node", "left").select("node", "parent", *sums, *passed.values())
    return written(left), leaves.select("node", *passed)
