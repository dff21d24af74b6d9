"""A folder of Parquet tables that jobs append to and replace safely.

Without a transactional table format, each table is a set of versions:
``<root>/<table>/v=<version>/`` holds the rows and the store-wide log
``<root>/_log`` lists committed (table, version) pairs.  A reader sees the
newest committed version of each table only, and one log entry can commit
several tables at once.

* ``append`` adds files to the current version through Spark's commit
  protocol, so a failed write leaves nothing visible; callers make appends
  idempotent by anti-joining on the key first, so a rerun repairs a failure.
* ``replace`` writes a whole new version and commits it by adding one row to
  the log, so readers never see a half-written table.
* ``stage`` writes intermediate results that later writes must not change
  (a lazy plan that reads its own target would change under it).

The root lives in shared storage (``spark.checkpoint.dir`` on a cluster), so
work survives the loss of any executor.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stockledger.sources import schemas
from stockledger.sources.listing import delete_folder, exists

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)


def new_run_id() -> str:
    """Sortable, unique id of one job run."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints: the cluster's ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Committed versions seen or written by this instance (one writer per store).
        self._versions: dict[str, str] = {}
        self._loaded = False
        # Staged results that this instance wrote, by run.
        self._written: dict[str, list[str]] = {}

    # -- paths -------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.table_path(name)}/v={version}"

    # -- versions ----------------------------------------------------------
    def _refresh(self) -> None:
        try:
            rows = (
                self.spark.read.schema(_LOG_SCHEMA)
                .parquet(self._log_path())
                .groupBy("table_name")
                .agg(F.max("version").alias("version"))
                .collect()
            )
        except AnalysisException:
            rows = []
        self._versions = {r.table_name: r.version for r in rows}
        self._loaded = True

    def current_version(self, name: str) -> str | None:
        if name not in self._versions and not self._loaded:
            self._refresh()
        return self._versions.get(name)

    def _commit(self, versions: dict[str, str]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, v, now) for t, v in versions.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path())
        self._versions.update(versions)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    # -- reads -------------------------------------------------------------
    def schema_of(self, name: str) -> T.StructType | None:
        return schemas.STORED.get(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of ``name``; an empty frame when the table does not exist yet."""
        schema = schema or self.schema_of(name)
        version = self.current_version(name)
        if version is None:
            if schema is None:
                raise KeyError(f"table {name} does not exist in {self.root}")
            # with the limit, Spark drops joins with the missing table from its plans
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._version_path(name, version))

    # -- writes ------------------------------------------------------------
    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet visible version of ``name``."""
        version = new_run_id()
        df.write.mode("errorifexists").parquet(self._version_path(name, version))
        return version

    def read_version(self, name: str, version: str) -> DataFrame:
        """The rows written by ``write_version``, committed or not."""
        return self.spark.read.parquet(self._version_path(name, version))

    def commit(self, name: str, version: str) -> None:
        """Make a version written by ``write_version`` the one readers see."""
        self._commit({name: version})

    def commit_all(self, versions: dict[str, str]) -> None:
        """Make several versions visible together, with one log entry."""
        if versions:
            self._commit(dict(versions))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace ``name`` with the rows of ``df``; readers switch only when it is complete."""
        self.commit(name, self.write_version(name, df))

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to ``name``; the first append creates the table."""
        self.append_all({name: df})

    def append_all(self, tables: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None) -> None:
        """Append to several tables in order; new and ``replaced`` ones become visible together at the end."""
        versions = {name: self.write_version(name, df) for name, df in (replaced or {}).items()}
        for name, df in tables.items():
            version = self.current_version(name)
            if version is None:
                versions[name] = self.write_version(name, df)
            else:
                df.write.mode("append").parquet(self._version_path(name, version))
        self.commit_all(versions)

    def stage(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under this run's staging folder and return it read back.

        A run that resumes under its old id gets what it had staged completely before
        the stop, so its decisions don't change with what it already appended.
        """
        path = f"{self.root}/_staging/{run_id}/{name}"
        if not exists(self.spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
            self._written.setdefault(run_id, []).append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard_staged(self, run_id: str) -> None:
        """Delete what this instance staged for a finished run; frames that read it stop working."""
        for path in self._written.pop(run_id, []):
            delete_folder(self.spark, path)

    def staged(self, run_id: str, name: str) -> DataFrame:
        """A frame staged earlier by run ``run_id``."""
        return self.spark.read.parquet(f"{self.root}/_staging/{run_id}/{name}")
