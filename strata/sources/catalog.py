"""Named tables: read-only inputs plus versioned tables that the jobs write.

A written table lives in ``{root}/{name}/``: every overwrite creates a new version folder of
Parquet files, and a small append-only commit log of the store (``{root}/_commits``) names
each table's current version with its table properties and clustering columns.  This gives, on plain Parquet:

* write-audit-publish — data is written first, checked (for example against fail rules), and
  only then committed; a failed check leaves the previous version current;
* replace-in-place — a merge that reads the current version can write the next one;
* properties that read back — the commit log carries them;
* exactly-once streaming sinks — a stream writes into one version folder with Spark's own sink
  log, and readers see only committed files.

Versions have one writer per table, as with any single-writer table layout.  Rows can be appended by any
number of writers at once: logs of runs, marks and results need no versions.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import evaluated_once

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("cluster_by", T.ArrayType(T.StringType()), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


# names that Spark sets itself and refuses in TBLPROPERTIES
RESERVED_PROPERTIES = ("provider", "location", "owner", "external", "is_managed_location")


class TableNotFound(Exception):
    """A table is neither written in the store nor among the given inputs."""


@dataclass(frozen=True)
class Commit:
    """One commit-log entry: version folder, operation, properties, cluster columns, batch id."""
    version: int
    path: str
    operation: str
    properties: dict = field(default_factory=dict)
    cluster_by: tuple = ()
    batch_id: int | None = None


def cluster_rows(df: DataFrame, columns) -> DataFrame:
    """Range-partition by the cluster columns, into about one partition per partition of ``df``, and sort within.

    Spark samples ``df`` for the ranges before it moves the rows, so ``df`` should be cheap to read twice.  A hash
    of the row's plain columns breaks ties, so the rows of a hot or NULL key spread over several partitions.
    """
    keys = [F.col(f"`{c}`") for c in columns]
    hashable = [f.name for f in df.schema if isinstance(f.dataType, T.AtomicType) and f.dataType != T.VariantType()]
    partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    ranged = df.repartitionByRange(partitions, *keys, F.xxhash64(*[F.col(f"`{c}`") for c in hashable]))
    return ranged.sortWithinPartitions(*keys)


def sql_text(text: str) -> str:
    """A string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _batch_folder(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _missing_path(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class TableStore:
    """Tables by name.

    ``root`` holds the tables the jobs write; ``inputs`` (optional) is a folder of given tables
    stored as ``{inputs}/{name}.parquet``.  A written table shadows an input of the same name,
    so a merge "in place" reads the input the first time and its own output afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: str | None = None, fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs.rstrip("/") if inputs else None
        # a store under a folder this run just named has no commits to read
        self._cache: list | None = [] if fresh else None

    # -- paths and log ------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.table_dir_root()}/{name}"

    def table_dir_root(self) -> str:
        return self.root

    def _log_dir(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> list:
        """Every commit of the store, read once and then kept current by this writer."""
        if self._cache is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self._log_dir()).collect()
            except AnalysisException as exc:
                if not _missing_path(exc):
                    raise
                rows = []
            self._cache = [
                (r.table_name, Commit(r.version, r.path, r.operation, dict(r.properties or {}),
                                      tuple(r.cluster_by or ()), r.batch_id), r.committed_at)
                for r in rows
            ]
            self._cache.sort(key=lambda t: (t[0], t[1].version, t[2]))
        return self._cache

    def refresh(self) -> None:
        """Forget the cached commit log (after another process wrote to the store)."""
        self._cache = None

    def history(self, name: str) -> list[Commit]:
        """All commits of a written table, oldest first (the log is a handful of rows)."""
        return [c for t, c, _ in self._commits() if t == name]

    def current(self, name: str) -> Commit | None:
        log = self.history(name)
        return log[-1] if log else None

    def _commit(self, name: str, commit: Commit) -> None:
        at = _dt.datetime.now(_dt.timezone.utc)
        row = (name, commit.version, commit.path, commit.operation, at, dict(commit.properties),
               list(commit.cluster_by), commit.batch_id)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_dir())
        self._commits().append((name, commit, at))

    # -- reading ------------------------------------------------------------------------
    def is_written(self, name: str) -> bool:
        return self.current(name) is not None or self._rows_at(self._added_dir(name)) is not None

    def input_path(self, name: str) -> str | None:
        return f"{self.inputs}/{name}.parquet" if self.inputs else None

    def _rows_at(self, path: str | None) -> DataFrame | None:
        """The Parquet rows under a folder, or None if there is nothing yet."""
        try:
            return self.spark.read.option("recursiveFileLookup", "true").parquet(path) if path else None
        except AnalysisException as exc:
            if not _missing_path(exc):
                raise
            return None

    def read(self, name: str) -> DataFrame:
        """The current version if there is one, else the given rows; in either case with all rows appended since."""
        head = self.current(name)
        if head is not None:
            # streamed tables hold one folder per micro-batch; what a crashed attempt left is not committed
            streamed = [c.batch_id for c in self.history(name) if (c.path, c.operation) == (head.path, "stream")]
            paths = [f"{head.path}/{_batch_folder(b)}" for b in sorted({b for b in streamed if b is not None})]
            return self.spark.read.option("recursiveFileLookup", "true").parquet(*(paths or [head.path]))
        given, added = self._rows_at(self.input_path(name)), self._rows_at(self._added_dir(name))
        if given is None and added is None:
            raise TableNotFound(f"table {name!r} is neither written nor given")
        if given is None or added is None:
            return given if added is None else added
        return given.unionByName(added, allowMissingColumns=True)

    def exists(self, name: str) -> bool:
        try:
            self.read(name)
            return True
        except TableNotFound:
            return False

    def properties(self, name: str) -> dict:
        head = self.current(name)
        return dict(head.properties) if head else {}

    def committed_batches(self, name: str) -> set:
        """The numbers of the micro-batches that the current version holds."""
        log = self.history(name)
        return {c.batch_id for c in log if c.batch_id is not None and c.path == log[-1].path}

    def read_batches(self, name: str, batches: Iterable[int]) -> DataFrame:
        """Only the rows of some micro-batches of a streamed table."""
        return self.spark.read.parquet(*[f"{self.current(name).path}/{_batch_folder(b)}" for b in batches])

    # -- writing ------------------------------------------------------------------------
    def _next_version(self, name: str) -> int:
        head = self.current(name)
        return 1 if head is None else head.version + 1

    def _added_dir(self, name: str) -> str:
        head = self.current(name)
        return f"{head.path if head else self.table_dir(name)}/added"

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table: to its current version, or beside its given rows.

        Each call writes a folder of its own, so any number of writers can append at the same time.
        """
        df.write.parquet(f"{self._added_dir(name)}/{uuid.uuid4().hex}")

    def write(
        self,
        df: DataFrame,
        name: str,
        cluster_by: Iterable[str] = (),
        properties: Mapping[str, str] | None = None,
        audit: Callable[[], None] | None = None,
        batch_id: int | None = None,
        kept: bool = False,
    ) -> Commit:
        """Write ``df`` as the table's next version.

        ``cluster_by`` range-partitions and sorts the rows so that files hold narrow, ordered
        ranges of those columns (readers skip files by their min/max statistics).  ``audit``
        runs after the data is written and before the commit; if it raises, nothing is
        committed and the previous version stays current.  ``kept`` says that ``df`` reads rows that are
        kept already, so that clustering them needs no copy of its own.
        """
        cols, head, version = list(cluster_by), self.current(name), self._next_version(name)
        # a unique folder: leftovers of an unpublished or failed attempt are never read
        path = f"{self.table_dir(name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        if cols:
            with nullcontext(df) if kept else evaluated_once(df) as rows:
                cluster_rows(rows, cols).write.parquet(path)
        else:
            df.write.parquet(path)
        if audit is not None:
            audit()
        props = dict(properties or (head.properties if head else {}))
        commit = Commit(version, path, "overwrite", props, tuple(cols), batch_id)
        self._commit(name, commit)
        return commit

    def write_batch(
        self, df: DataFrame, name: str, batch_id: int, properties: Mapping[str, str] | None = None,
        cluster_by: Iterable[str] = (), restart: bool = False,
    ) -> None:
        """Idempotent append of one stream micro-batch.

        The batch gets its own folder inside the table's stream folder, overwritten if the batch
        is replayed after a failure, and is then committed with its id; a committed batch is
        skipped.  Readers see each batch's rows once.  ``restart`` begins a new version with this batch.
        """
        if batch_id in self.committed_batches(name) and not restart:
            return
        head = self.current(name)
        if head is None or head.operation != "stream" or restart:
            version = self._next_version(name)
            head = Commit(version, f"{self.table_dir(name)}/v{version:06d}", "stream", dict(properties or {}))
        df.write.mode("overwrite").parquet(f"{head.path}/{_batch_folder(batch_id)}")
        self._commit(name, Commit(head.version, head.path, "stream", dict(head.properties), tuple(cluster_by), batch_id))

    def register(self, name: str, database: str) -> None:
        """Point the session catalog's table ``database``.``name`` at the current version, with its properties.

        Others then query the table by name, and ``SHOW TBLPROPERTIES`` tells where it comes from.  Files stay as they are.
        Properties whose names Spark reserves for itself stay out.  Sessions that have read the table see its new version
        after ``REFRESH TABLE``.
        """
        head, table = self.current(name), f"`{database}`.`{name}`"
        if head is None:
            raise TableNotFound(f"table {name!r} is not written")
        schema = self.read(name).schema
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if self.spark.catalog.tableExists(table) and self.spark.table(table).schema != schema:
            self.spark.sql(f"DROP TABLE {table}")  # an external table's files stay
        location = sql_text(head.path)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {location}")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        shown = [r.key for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()]
        old = [k for k in shown if k not in head.properties and not k.startswith("option.")]
        if old:
            self.spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(sql_text, old))})")
        props = [f"{sql_text(k)} = {sql_text(v)}" for k, v in head.properties.items()
                 if v is not None and k not in RESERVED_PROPERTIES]
        if props:
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({', '.join(props)})")
        self.spark.catalog.refreshTable(table)

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        head = self.current(name)
        if head is None:
            raise TableNotFound(f"table {name!r} is not written")
        self._commit(
            name, Commit(head.version, head.path, "set_properties", dict(properties), head.cluster_by, head.batch_id)
        )

    def properties_frame(self, names: Iterable[str]) -> DataFrame:
        """(table_name, prop_key, prop_value) for the given written tables, read back from their logs."""
        rows = [(n, k, v) for n in names for k, v in sorted(self.properties(n).items())]
        return self.spark.createDataFrame(rows, "table_name string, prop_key string, prop_value string")
