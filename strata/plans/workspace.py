"""A job's surroundings: the session, the table store and the spec table."""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata import ENGINE_VERSION
from strata.session import new_run_root, use_utc
from strata.sources.catalog import TableStore


@dataclass
class Workspace:
    """A session, a table store over given and written tables, and the spec table name."""
    spark: SparkSession
    store: TableStore
    engine_version: str = ENGINE_VERSION
    environment: str = "dev"
    spec_table: str = "dataflow_spec"
    database: str | None = None  # catalog database that ingested tables are registered in
    landing_roots: dict = field(default_factory=dict)  # spec path -> physical folder
    landing_formats: dict = field(default_factory=dict)  # spec path -> layout of that folder

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str | None = None, root: str | None = None, label: str = "run", **kw
    ) -> "Workspace":
        """Pin UTC and open a store over ``data_dir`` (given tables) and ``root`` (written ones)."""
        use_utc(spark)
        fresh = root is None
        return cls(spark, TableStore(spark, root or new_run_root(spark, label), data_dir, fresh=fresh), **kw)

    def specs(self) -> DataFrame:
        return self.store.read(self.spec_table)

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def checkpoint_dir(self, name: str) -> str:
        """A stream's progress lies beside the tables it writes, so a new application finds both or neither."""
        return f"{self.store.root}/_streams/{name}"

    def landing_path(self, spec_path: str) -> str:
        return self.landing_roots.get(spec_path, spec_path)

    def landing_format(self, spec_path: str, declared: str | None) -> str:
        return self.landing_formats.get(spec_path) or declared or "json"


def new_id() -> str:
    """A fresh run or reconciliation id."""
    return str(uuid.uuid4())


def now_utc() -> _dt.datetime:
    """The current time in UTC."""
    return _dt.datetime.now(_dt.timezone.utc)
