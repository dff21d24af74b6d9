"""SHA-256 digests of values that belong together, read as a stream so that no group is held in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def digest_runs(rows: DataFrame, key: str, value: str, digest: str, separator: str) -> DataFrame:
    """One row for each key: the lowercase hex digest of its values joined by ``separator``.

    The rows of a key must lie together in one partition, in the order wanted. ``value`` is a text without nulls.
    """
    schema = T.StructType([rows.schema[key], T.StructField(digest, T.StringType())])
    joint = separator.encode()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, current = None, None
        for batch in batches:
            keys, digests, column = [], [], batch.column(0)
            for name, text in zip(column.to_pylist(), batch.column(1).to_pylist()):
                if running is None or name != current:
                    if running is not None:
                        keys.append(current)
                        digests.append(running.hexdigest())
                    running, current = hashlib.sha256(), name
                else:
                    running.update(joint)
                running.update(text.encode("utf-8", "surrogatepass"))
            column_type = column.type
            yield pa.RecordBatch.from_arrays([pa.array(keys, column_type), pa.array(digests, pa.string())], [key, digest])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], column_type), pa.array([running.hexdigest()])], [key, digest])

    return rows.select(key, value).mapInArrow(stream, schema)
