"""A folder of landed, staging and control tables, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitload import schemas
from orbitload.sources.landed import spread

LANDING = ("feed_responses", "browse_responses")

SCHEMAS = {
    "feed_responses": schemas.FEED_RESPONSES,
    "browse_responses": schemas.BROWSE_RESPONSES,
    "stg_neo_daily": schemas.STG_NEO_DAILY,
    "stg_neo_legacy": schemas.STG_NEO_LEGACY,
    "run_ledger": schemas.RUN_LEDGER,
    "run_closures": schemas.RUN_CLOSURES,
    "load_params": schemas.LOAD_PARAMS,
}


class TableFolder:
    """Reads ``<folder>/<table>.parquet`` with the declared schema of each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        frame = reader.parquet(self.path(name))
        return spread(frame) if name in LANDING else frame

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
