"""Reading the raw extracts and seeds by name with declared schemas.

A source is a folder holding one table per name, as Parquet (``name.parquet``)
or as comma-separated files with a header row (``name.csv`` or a folder of
them).  Columns bind by name, never by position, and a missing table or column
fails before any job writes anything.

Each comma-separated file may have its own column order.  Values keep their
spaces, quotes, commas and line breaks; an empty field is NULL.  An extract
without a ``source_file`` column gets its file's name.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stockledger.sources import schemas
from stockledger.sources.listing import first_line, list_files


class MissingInputError(ValueError):
    """An input table or one of its declared columns is absent."""


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", defaults: dict[str, str] | None = None
) -> DataFrame:
    """Read one table, check every declared column is present or has a default, and cast to the declared types."""
    try:
        df = read_text_table(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise MissingInputError(f"cannot read input table at {path}: {exc}") from exc
    for name, value in (defaults or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingInputError(f"input table at {path} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a comma-separated file, or of a folder of them, as text with ``source_file``.

    Only the header lines are read beforehand. Files with equal headers are read together,
    and all files must have the same columns.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in list_files(spark, path):
        if not file.path.rpartition("/")[2].startswith(("_", ".")) and file.size:
            layouts.setdefault(tuple(next(csv.reader([first_line(spark, file.path)]))), []).append(file.path)
    if not layouts:
        raise MissingInputError(f"no comma-separated files at {path}")
    parts = []
    for names, files in layouts.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        rows = spark.read.schema(schema).csv(files, header=True, mode="FAILFAST", escape='"', multiLine=True)
        values = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names]
        parts.append(rows.select(*values, *([] if "source_file" in names else [F.col("_metadata.file_name").alias("source_file")])))
    return reduce(lambda one, other: one.unionByName(other), parts)


# How CSV files written by this library mark NULL, so empty text survives a round trip.
NULL_MARK = "\\N"


class RawTables:
    """The extracts and seeds of one source folder, read lazily by name.

    ``defaults`` gives, per table, the values of columns that older extracts lack.
    ``text_dir`` names another folder, which holds the extracts of orders and
    receipts as comma-separated files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        fmt: str = "parquet",
        defaults: dict[str, dict[str, str]] | None = None,
        text_dir: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.fmt = fmt
        self.defaults = defaults or {}
        self.text_dir = text_dir and text_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def place(self, name: str) -> tuple[str, str]:
        """Where a table lies, and its format."""
        if self.text_dir and name in schemas.EXTRACTS:
            return f"{self.text_dir}/{name}.csv", "csv"
        return f"{self.source_dir}/{name}.{self.fmt}", self.fmt

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            path, fmt = self.place(name)
            self._cache[name] = read_table(self.spark, path, schemas.INPUTS[name], fmt, self.defaults.get(name))
        return self._cache[name]

    def require(self, *names: str) -> None:
        """Fail early when any of ``names`` is missing or incomplete."""
        for name in names:
            self[name]


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated files with a header row, replacing what ``path`` held.

    Used to hand an issue log to people and tools that read CSV.  NULL is
    written as ``\\N`` and empty text as a quoted empty field, so the two stay apart
    when the file is read back with ``read_csv``.
    """
    writer = df.write.mode("overwrite").options(header=True, nullValue=NULL_MARK, escape='"')
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` with their declared schema."""
    all_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    df = spark.read.csv(
        path, header=True, schema=all_text, enforceSchema=False, mode="FAILFAST", nullValue=NULL_MARK, escape='"', multiLine=True
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
