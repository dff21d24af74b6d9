"""Shared pieces of the streaming jobs: file sources, batch partials and workspaces."""

from __future__ import annotations

import hashlib
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from stockledger.sources.extracts import MissingInputError
from stockledger.sources.listing import is_folder, list_files, qualified
from stockledger.sources.store import workspace_root


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table is either a folder ``name.parquet/`` of files or files named
    ``name*.parquet`` directly in ``folder``; new files are picked up as they land,
    all waiting ones together, so a day split over several files stays whole.
    Fails if there is neither, as a stream over nothing would wait silently.
    """
    reader = spark.readStream.schema(schema)
    table_dir = f"{folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table_dir):
        return reader.parquet(table_dir)
    if not any(fnmatch(file.path.rpartition("/")[2], f"{name}*.parquet") for file in list_files(spark, folder)):
        raise MissingInputError(f"no files of table {name} in {folder}")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def stream_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Workspace folder of one streaming job over one source (checkpoint and outputs), kept across releases."""
    key = hashlib.sha1(f"{qualified(spark, source_dir)}|{job}".encode()).hexdigest()[:16]
    return f"{workspace_root(spark)}/stockledger-streams/{job}-{key}"


def write_partial(df: DataFrame, root: str, batch_id: int, name: str = "partials") -> None:
    """Write one micro-batch's partial result; a replayed batch overwrites its own partial only."""
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def read_partials(spark: SparkSession, root: str, schema: T.StructType, name: str = "partials") -> DataFrame:
    """All committed batch partials (empty before the first batch)."""
    try:
        return spark.read.parquet(f"{root}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
