"""Removal of long passages that repeat across documents.

A passage repeats when a window of consecutive words also stands in a document
with a smaller id. The work goes in three steps, each linear in the corpus:

1. Every window is represented by its minimizer, the short phrase in it with
   the smallest hash. Counting these phrases confirms the ones that recur.
2. Documents are dealt into buckets of bounded size. Each bucket compiles an
   Aho-Corasick automaton of the confirmed phrases that it holds and streams its
   documents through it. Windows around the phrases found are counted by a
   64-bit hash, which yields the smallest id that holds each window. Only windows
   with a confirmed phrase take part, so a chance equality of hashes is rarer than
   one in a million million for a billion of them.
3. Each bucket gets the recurring windows that it holds and removes the words
   that they cover.

A phrase or window shared by many documents is reduced to one row for each
bucket before it is sent, so frequent passages do not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_windows import Words, sliding

PHRASE_WORDS = 8
BUCKET_BYTES = 8 << 20

_REMOVED = "id bigint, n_words bigint, n_removed bigint, kept_text string, removed array<struct<first:int,end:int>>"


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    phrase: int = PHRASE_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Cut the words covered by windows that a document with a smaller id also holds.

    Returns one row for each input row: ``id_col``, ``n_words``, ``n_removed``,
    ``kept_text`` (the kept words joined by single spaces) and ``removed``, the
    word ranges that were cut. Ids are integers. A null text has no words. Rows
    with a null id are kept whole and cut nothing elsewhere; rows that repeat an
    id are not copies of each other. Other columns are ignored.
    """
    if not 1 <= phrase <= window:
        raise ValueError("a phrase has at least one word and fits into the window")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    texts = texts.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))

    def minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases, ids, homes = [], [], []
            for doc, text, home in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if doc is None:
                    continue
                found = _minimizer_phrases(Words(text), window, phrase)
                phrases += found
                ids += [doc] * len(found)
                homes += [home] * len(found)
            yield pa.record_batch(
                [pa.array(phrases, pa.binary()), pa.array(ids, pa.int64()), pa.array(homes, pa.int32())],
                ["phrase", "id", "bucket"],
            )

    def shared_windows(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        return _shared_windows(texts, phrases, window, phrase)

    def cut(texts: pa.Table, windows: pa.Table) -> pa.Table:
        return _cut(texts, windows, window)

    phrases = _recurring(
        texts.mapInArrow(minimizers, "phrase binary, id bigint, bucket int"), ["phrase"], "id", "id"
    )
    by_bucket = texts.groupBy("bucket")
    windows = by_bucket.cogroup(phrases.groupBy("bucket")).applyInArrow(
        shared_windows, "key bigint, low bigint, high bigint, bucket int"
    )
    windows = _recurring(windows, ["key"], "low", "high")
    return (
        by_bucket.cogroup(windows.groupBy("bucket"))
        .applyInArrow(cut, _REMOVED)
        .withColumnRenamed("id", id_col)
    )


def _recurring(rows: DataFrame, keys: list[str], low: str, high: str) -> DataFrame:
    """Keys held by two ids or more, with the smallest id, once for each bucket that holds them."""
    return (
        rows.groupBy(*keys)
        .agg(F.min(low).alias("first"), F.max(high).alias("last"), F.collect_set("bucket").alias("buckets"))
        .where("first < last")
        .select(*keys, "first", F.explode("buckets").alias("bucket"))
    )


def _minimizer_phrases(words: Words, window: int, phrase: int) -> list[bytes]:
    """The distinct phrases that are the smallest of some window of the text."""
    if len(words) < window:
        return []
    hashes = words.hashes(phrase)
    smallest = np.unique(sliding(hashes, window - phrase + 1))
    _, firsts = np.unique(hashes, return_index=True)
    firsts = firsts[np.isin(hashes[firsts], smallest, assume_unique=True)]
    return [words.window(i, phrase) for i in firsts.tolist()]


def _automaton(phrases: list[bytes]) -> ahocorasick.Automaton | None:
    """An automaton over bytes read as Latin-1, with a space on either side of each phrase."""
    if not phrases:
        return None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for found in phrases:
        automaton.add_word(f" {found.decode('latin-1')} ")
    automaton.make_automaton()
    return automaton


def _shared_windows(texts: pa.Table, phrases: pa.Table, window: int, phrase: int) -> pa.Table:
    """Hashes of the windows whose minimizer recurs, with the smallest and largest id in the bucket."""
    automaton = _automaton(phrases["phrase"].to_pylist())
    keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if automaton is not None:
        for doc, text in zip(texts["id"].to_pylist(), texts["text"].to_pylist(), strict=True):
            words = Words(text)
            if doc is None or len(words) < window:
                continue
            ends = [end for end, _ in automaton.iter(f" {words.joined.decode('latin-1')} ")]
            if not ends:
                continue
            # The match ends on the space after the phrase; the text is shifted by the space in front.
            starts = np.searchsorted(words.ends, np.asarray(ends) - 1) - phrase + 1
            hashes = words.hashes(phrase)
            at = np.isin(sliding(hashes, window - phrase + 1), hashes[starts])
            keys.append(words.hashes(window)[at])
            ids.append(np.full(len(keys[-1]), doc))
    key, doc = np.concatenate(keys), np.concatenate(ids)
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.ones(len(key) + 1, bool)
    new[1:-1] = key[1:] != key[:-1]
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    bucket = texts["bucket"][0].as_py() if len(texts) else 0
    return pa.table(
        {
            "key": key[first].view(np.int64),
            "low": doc[first],
            "high": doc[last],
            "bucket": np.full(len(first), bucket, np.int32),
        }
    )


def _cut(texts: pa.Table, windows: pa.Table, window: int) -> pa.Table:
    """Remove the words that windows first seen in smaller ids cover."""
    key = windows["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    key = np.append(key[order], np.uint64(0))
    first = np.append(windows["first"].to_numpy()[order], np.iinfo(np.int64).max)
    rows: dict[str, list] = {name: [] for name in ("id", "n_words", "n_removed", "kept_text", "removed")}
    for doc, text in zip(texts["id"].to_pylist(), texts["text"].to_pylist(), strict=True):
        words = Words(text)
        kept, ranges = words.joined, []
        if doc is not None and len(words) >= window and len(key) > 1:
            hashes = words.hashes(window)
            at = np.searchsorted(key[:-1], hashes)
            places = np.flatnonzero((key[at] == hashes) & (first[at] < doc))
            if len(places):
                gaps = np.flatnonzero(np.diff(places) > window)
                begins = places[np.concatenate([[0], gaps + 1])].tolist()
                ends = (places[np.concatenate([gaps, [len(places) - 1]])] + window).tolist()
                ranges = list(zip(begins, ends, strict=True))
                edges = [0, *(x for pair in ranges for x in pair), len(words)]
                kept = b" ".join(
                    words.window(a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True) if b > a
                )
        rows["id"].append(doc)
        rows["n_words"].append(len(words))
        rows["n_removed"].append(sum(b - a for a, b in ranges))
        rows["kept_text"].append(kept.decode("utf-8", "replace"))
        rows["removed"].append([{"first": a, "end": b} for a, b in ranges])
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(rows.items(), kinds, strict=True)})
