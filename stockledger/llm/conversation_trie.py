"""The prefix tree of a set of conversations: which openings they share, and what sharing would save.

A node stands for a sequence of turns that starts at least one conversation. Nodes
are found by a digest of their sequence, so conversations meet in the same node
without being compared. Subtree totals come from parallel tree contraction, as
conversations can be hundreds of turns long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .ordered_digests import digest_runs
from .sharing import written
from .tree_contraction import subtree_totals

NO_MEMBERS = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of an empty text


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """From (conv_id, turn, role, text) one row for each distinct opening sequence of turns.

    Turns are taken in order of ``turn``, nulls first and ties by role and then by a digest of
    the text; a null role or text is empty. The root is the empty sequence, which starts
    every conversation. ``conversations`` may list further ids (conv_id) that have no
    turns. Repeated rows are turns of their own, and without any conversation there are no nodes.

    Columns: conv_id, the smallest member (conversations that start with the sequence); depth;
    parent_conv_id; n_convs, the members; n_children; n_leaves, childless nodes in the
    subtree; saved_tokens, the words that members after the first repeat, over the subtree;
    ends_sha256, a digest of the ids of members that end here, ascending, joined by commas.
    """
    steps = written(_memberships(turns))
    root = F.struct(F.lit(0).cast("bigint").alias("depth"), *[F.lit(0).cast("bigint").alias(name) for name in "ab"])
    listed = steps.where("node.depth = 1").select("conv_id")
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id")).distinct()
    turnless = listed.join(steps.where("node.depth = 1"), "conv_id", "left_anti")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("parent").alias("parent"), F.first("words").alias("words")
    ).unionByName(
        listed.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
            root.alias("node"), "conv_id", "n_convs", F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"), F.lit(0).alias("words")
        )
    )
    nodes = nodes.join(nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")), "node", "left")
    nodes = written(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    totals = subtree_totals(
        nodes.select("node", "parent", F.when(F.col("n_children") == 0, 1).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        ["n_leaves", "saved_tokens"],
    )
    ends = steps.where("ends").select("node", "conv_id").unionByName(turnless.select(root.alias("node"), "conv_id"))
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").withColumn("_id", F.col("conv_id").cast("string"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node")
        .join(digest_runs(ends, "node", "_id", "ends_sha256", ","), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
        )
    )


def _memberships(turns: DataFrame) -> DataFrame:
    """For each turn the node that it leads to, that node's parent, and whether the conversation ends there.

    A node is named by its depth and 128 bits that combine the digests of its turns, each mixed
    with its place. Texts are reduced to digests and word counts before they are shuffled.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    narrow = turns.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = narrow.withColumn("depth", F.row_number().over(order).cast("bigint")).withColumn("ends", F.lead("conv_id").over(order).isNull())
    own = {name: F.xxhash64(F.lit(name), "depth", "a", "b") for name in "ab"}
    placed = placed.select("conv_id", "depth", "words", "ends", *[digest.alias(name) for name, digest in own.items()])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = [F.bit_xor(name).over(so_far).alias(f"to_{name}") for name in "ab"]
    placed = placed.select("*", *prefix)
    before = [F.col(f"to_{name}").bitwiseXOR(F.col(name)).alias(name) for name in "ab"]
    return placed.select(
        "conv_id", "words", "ends", F.struct("depth", F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("node"),
        F.struct((F.col("depth") - 1).alias("depth"), *before).alias("parent"),
    )
