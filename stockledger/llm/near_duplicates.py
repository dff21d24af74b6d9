"""Jaccard self-join of texts on word shingles through MinHash bands.

Each band hashes a fixed number of MinHash values of a text into one key. Texts
that share a key are candidates. The number is the largest with which the bands
find pairs at the threshold with the target recall; with more values they would
miss more, with fewer they would only add work. A few links can so be missed.

Candidates form groups, and all pairs of a group are verified on their exact
shingle sets. Texts with equal sets are one text to the join. A group's texts
meet in blocks of bounded size, and only counts and one link to the smallest
similar text leave a block, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .word_windows import Words, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 48
DEPTH = 16
RECALL = 0.995
BLOCK_TEXTS = 512
BIN_WORDS = 1_000_000
#: Groups with fewer texts than this in all are sent to the documents, 24 bytes a text.
BROADCAST_TEXTS = 400_000


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Shorten the matched prefix from full depth until the forest reaches the recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle."""
    words = Words(text)
    return np.unique(words.hashes(min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


class Forest:
    """The prefixes of a shingle set in each tree, as one 64-bit key a tree."""

    def __init__(self, trees: int, depth: int) -> None:
        random = np.random.default_rng(5)
        self.factors = random.integers(0, 2**32, trees * depth, dtype=np.uint32) | np.uint32(1)
        self.shifts = random.integers(0, 2**32, trees * depth, dtype=np.uint32)
        self.weights = random.integers(0, 2**63, (trees, depth), dtype=np.uint64) | np.uint64(1)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(values), 512):
            hashed = self.factors[:, None] * values[start : start + 512] + self.shifts[:, None]
            least = np.minimum(least, hashed.min(1))
        trees, depth = self.weights.shape
        mixed = mix(least.astype(np.uint64)).reshape(trees, depth)
        return mix((mixed * self.weights).sum(1, dtype=np.uint64) + np.arange(trees, dtype=np.uint64)).view(np.int64)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    shingle: int = SHINGLE_WORDS,
    trees: int = TREES,
    recall: float = RECALL,
) -> DataFrame:
    """The class of each text and the number of its links.

    Two rows are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity``. Returns for each row ``id_col``, ``class_id`` (the
    smallest id among all rows reachable by links) and ``n_links`` (other rows
    linked directly). Ids are integers. Texts without words, null ones included,
    have no links and form their own class; rows with a null id have no class
    and no links. Rows that repeat an id count as rows of their own.
    """
    forest = Forest(trees, prefix_length(similarity, trees, recall=recall))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = shingle_set(text, shingle)
                if doc is None or not len(found):
                    rows.append((doc, None, None, 0, None))
                    continue
                order = np.arange(1, len(found) + 1, dtype=np.uint64)
                sums = found.sum(dtype=np.uint64), (mix(found + order) * (2 * order + np.uint64(1))).sum(dtype=np.uint64)
                rows.append((doc, *(int(x.view(np.int64)) for x in sums), len(found), forest.keys(found)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "set1", "set2", "size", "keys"])

    signed = texts.mapInArrow(sign, "id bigint, set1 bigint, set2 bigint, size int, keys array<bigint>").checkpoint()
    distinct = (
        signed.where("size > 0")
        .groupBy("set1", "set2")
        .agg(F.min("id").alias("text_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("keys").alias("keys"))
        .checkpoint()
    )
    members = _grouped(distinct)
    links = _verified(texts, members, similarity, shingle).checkpoint()
    classes = connected_components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.select("set1", "set2", "text_id", "copies")
        .join(links.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id", "left")
        .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    )
    return signed.select("id", "set1", "set2").join(known, ["set1", "set2"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "text_id", "id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
    )


def _grouped(distinct: DataFrame) -> DataFrame:
    """Texts that share a prefix with another, directly or through others, dealt into blocks."""
    keys = distinct.select("text_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("last")).where("hub < last")
    edges = keys.join(shared, "key").select(F.col("text_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(edges)
    heads = groups.select(F.col("component").alias("node"), "component").distinct()
    members = groups.unionByName(heads).withColumnRenamed("node", "text_id")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    return (
        members.join(sizes, "component")
        .join(distinct.select("text_id", "copies", "size"), "text_id")
        .withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
        .checkpoint()
    )


def _verified(texts: DataFrame, members: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Exact links of each text: (text_id, root, links), a row for each pair of blocks."""
    count, words = members.agg(F.count("*"), F.sum(F.col("size") * F.col("blocks"))).first()
    bins = (words or 0) // BIN_WORDS + 1
    members = F.broadcast(members) if count <= BROADCAST_TEXTS else members
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = (
        texts.join(members, texts["id"] == members["text_id"])
        .select("text_id", "text", "copies", "component", "block", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("bin", F.pmod(F.xxhash64("component", "low", "high"), F.lit(bins)))
        .drop("other")
    )

    def verify(table: pa.Table) -> pa.Table:
        rows = table.to_pandas().drop_duplicates(["text_id", "low", "high"])
        out = [(np.zeros(0, np.int64),) * 3]
        for (_, low, high), group in rows.groupby(["component", "low", "high"], sort=False):
            ids = group["text_id"].to_numpy()
            similar = similar_pairs([shingle_set(x, shingle) for x in group["text"]], similarity)
            if low != high:
                block = group["block"].to_numpy()
                similar &= block[:, None] != block[None, :]
            out.append((ids, smallest_reachable(ids, similar), similar @ group["copies"].to_numpy()))
        return pa.table(dict(zip(("text_id", "root", "links"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return met.groupBy("bin").applyInArrow(verify, "text_id bigint, root bigint, links bigint")


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the Jaccard similarity, as a matrix."""
    count, sizes = len(sets), np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(held > 1) - 1
    common = held[place] > 1
    owner, column = owner[common], rank[place[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both, width = np.zeros((count, count), np.float32), max(64, (1 << 22) // count)
    for start in range(0, int(rank[-1]) + 1, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        matrix = np.zeros((count, min(width, int(rank[-1]) + 1 - start)), np.float32)
        matrix[owner[part], column[part] - start] = 1
        both += matrix @ matrix.T
    similar = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-3
    np.fill_diagonal(similar, False)
    return similar


def smallest_reachable(ids: np.ndarray, similar: np.ndarray) -> np.ndarray:
    """The smallest id that each text reaches through similar pairs."""
    roots, before = ids.copy(), None
    near = similar | np.eye(len(ids), dtype=bool)
    while before is None or (roots != before).any():
        before = roots
        roots = np.where(near, roots[None, :], np.iinfo(np.int64).max).min(1)
    return roots
