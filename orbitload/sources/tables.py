"""Managed staging and control tables.

Tables of a file format such as Parquet are registered in the session catalog
and partitioned by version and batch. Every append writes a batch of its own
and publishes it, complete, by one catalog change; a load that dies while it
writes or commits leaves files that no reader sees. ``replace`` publishes the
new contents as the next version in the same way. Frames read earlier keep the
files they were read with. One job at a time may replace a table; any number
may append.

Table formats with commits of their own are left to do all this themselves.

The ledger is only appended to: the closing of a run is a row of
``ledger_closures``, which is merged in when the ledger is read, so loads that
run side by side do not undo each other's entries.

The root defaults to a folder inside ``spark.checkpoint.dir``, the shared
folder a cluster names for durable intermediate data.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitload import schemas
from orbitload.functions.time import ntz, utc_now
from orbitload.operators.control import merge_closures
from orbitload.session import checkpoint_root


class TableStore(Protocol):
    """What a load needs from the place its staging and control tables live."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...

    def ensure(self, name: str, schema: T.StructType) -> bool: ...

    def append(self, name: str, frame: DataFrame) -> None: ...

    def close_run(self, run_id: str, status: str, message: str | None, records: int, end_ts: dt.datetime,
                  params: DataFrame | None = None) -> None: ...

    def set_params(self, params: DataFrame) -> None: ...


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


# Formats whose files only become a table by being listed in the catalog.
FILE_FORMATS = {"parquet", "orc", "avro", "json", "csv"}
PARTITIONS = {"table_version": T.IntegerType(), "batch": T.StringType()}
SORTED = {"stg_neo_daily": "date", "stg_neo_legacy": "id"}
ANSWERS_PER_GROUP = 500  # a task reads a row group at least, and bodies have up to hundreds of kB
LEDGER, CLOSURES = "run_ledger", "ledger_closures"
CLOSURE_LOG = T.StructType([*schemas.RUN_CLOSURES, T.StructField("logged_at", T.TimestampNTZType())])


class Warehouse:
    """Tables of one format in one catalog namespace, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None, file_format: str = "parquet"):
        self.spark = spark
        self.namespace = _ident(namespace)
        self.file_format = file_format
        self.root = (root or f"{checkpoint_root(spark)}/warehouse").rstrip("/")
        self._locations: dict[str, str] = {}
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")

    def table(self, name: str) -> str:
        return f"{self.namespace}.{_ident(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create ``name`` empty with ``schema`` unless it exists; True if created."""
        if self.exists(name):
            return False
        self.create(name, self.spark.createDataFrame([], schema))
        return True

    def ensure_all(self, tables: dict[str, T.StructType] | None = None) -> DataFrame:
        """Create every missing table; one row per table with ``created``."""
        tables = schemas.TABLES if tables is None else tables
        made = [(name, self.ensure(name, schema)) for name, schema in tables.items()]
        return self.spark.createDataFrame(made, "table_name string, created boolean")

    def _location(self, name: str) -> str:
        if name not in self._locations:
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(name)}")
            self._locations[name] = described.where("col_name = 'Location'").first()["data_type"]
        return self._locations[name]

    def _published(self, name: str) -> tuple[int, list[str]]:
        """The current version of a table and the folders of its batches."""
        folders = [row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.table(name)}").collect()]
        versions = [int(folder.split("/")[0].split("=")[1]) for folder in folders]
        current = max(versions, default=0)
        return current, [folder for folder, version in zip(folders, versions) if version == current]

    def _write(self, location: str, version: int, frame: DataFrame, name: str = "") -> str:
        """Write a batch, which nobody sees yet, and return its partition."""
        batch = f"{name}{uuid.uuid4().hex}"
        writer = frame.write.format(self.file_format)
        if "body" in frame.columns:
            writer = writer.option("parquet.block.row.count.limit", str(ANSWERS_PER_GROUP))
        writer.save(f"{location}/table_version={version}/batch={batch}")
        return f"PARTITION (table_version = {version}, batch = '{batch}')"

    def _stored(self, name: str) -> DataFrame:
        # The cached table is refreshed first: streams write through their own session.
        self.spark.catalog.refreshTable(self.table(name))
        table = self.spark.table(self.table(name))
        if self.file_format not in FILE_FORMATS:
            return table
        schema = T.StructType([field for field in table.schema if field.name not in PARTITIONS])
        folders = [f"{self._location(name)}/{folder}" for folder in self._published(name)[1]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.file_format).schema(schema).load(folders)

    def read(self, name: str) -> DataFrame:
        """Current contents of ``name``; of the ledger, with all runs closed that have been."""
        stored = self._stored(name)
        if name != LEDGER or not self.exists(CLOSURES):
            return stored
        newest = self._stored(CLOSURES).groupBy("run_id").agg(
            F.max_by(F.struct(*schemas.RUN_CLOSURES.names), "logged_at").alias("closure"))
        return merge_closures(stored, newest.select("closure.*"))

    def holds(self, name: str, batch: str) -> bool:
        """Whether a batch appended under this name is in the table."""
        return any(f"/batch={batch}." in folder for folder in self._published(name)[1])

    def append(self, name: str, frame: DataFrame, batch: str | None = None) -> None:
        """Append ``frame`` (columns matched by name to the table's order), all of it or nothing.

        Rows are stored in the order of :data:`SORTED`, so that readers of some
        days or bodies skip the rest of each file. A batch with a name (letters,
        digits and hyphens) can be found again with :meth:`holds`.
        """
        frame = frame.select(*self._stored(name).columns)
        if self.file_format in FILE_FORMATS:
            if name in SORTED:
                frame = frame.sortWithinPartitions(SORTED[name])
            named = {"name": f"{batch}."} if batch else {}
            part = self._write(self._location(name), self._published(name)[0], frame, **named)
            self.spark.sql(f"ALTER TABLE {self.table(name)} ADD {part}")
        else:
            frame.write.insertInto(self.table(name))

    def create(self, name: str, frame: DataFrame) -> None:
        """Register a new table holding ``frame``; fails if it exists."""
        location = f"{self.root}/{self.namespace}/{_ident(name)}"
        if self.file_format not in FILE_FORMATS:
            frame.write.format(self.file_format).option("path", location).saveAsTable(self.table(name))
            return
        batch = self._write(location, 0, frame)
        columns = T.StructType([*(T.StructField(f.name, f.dataType) for f in frame.schema),
                                *(T.StructField(*partition) for partition in PARTITIONS.items())])
        self.spark.sql(f"CREATE TABLE {self.table(name)} ({columns.toDDL()}) USING {self.file_format} "
                       f"PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {self.table(name)} ADD {batch}")

    def replace(self, name: str, frame: DataFrame) -> None:
        """Swap the table's contents for ``frame`` once ``frame`` is fully written."""
        if not self.exists(name):
            self.create(name, frame)
            return
        frame = frame.select(*self._stored(name).columns)
        if self.file_format not in FILE_FORMATS:
            frame.write.insertInto(self.table(name), overwrite=True)
            return
        version, folders = self._published(name)
        batch = self._write(self._location(name), version + 1, frame)
        self.spark.sql(f"ALTER TABLE {self.table(name)} ADD {batch}")
        old = [f"PARTITION (table_version = {version}, batch = '{folder.split('batch=')[1]}')" for folder in folders]
        if old:
            self.spark.sql(f"ALTER TABLE {self.table(name)} DROP {', '.join(old)}")

    def close_runs(self, closures: DataFrame) -> None:
        """Log final run states, one for each run; a later one replaces those before."""
        self.ensure(CLOSURES, CLOSURE_LOG)
        self.append(CLOSURES, closures.withColumn("logged_at", ntz(utc_now())))

    def close_run(self, run_id: str, status: str, message: str | None, records: int, end_ts: dt.datetime,
                  params: DataFrame | None = None) -> None:
        """Close a run, then store ``params``, if any: a job that dies in between repeats a full load, which adds nothing."""
        self.close_runs(self.spark.createDataFrame([(run_id, status, message, int(records), end_ts)], schemas.RUN_CLOSURES))
        if params is not None:
            self.set_params(params)

    def set_params(self, params: DataFrame) -> None:
        self.replace("load_params", params)


def ledger_row(spark: SparkSession, run_id: str, run_name: str, start_ts: dt.datetime) -> DataFrame:
    """The IN PROGRESS row that opens a run: 0 records, no message, no end."""
    return spark.createDataFrame(
        [(run_id, run_name, schemas.IN_PROGRESS, None, 0, start_ts, None)], schemas.RUN_LEDGER
    )


def rows_of_run(store: TableStore, table: str, run_id: str) -> DataFrame:
    """Rows a run appended to a staging table, found by their lineage."""
    return store.read(table).where(F.col("run_id") == run_id)
