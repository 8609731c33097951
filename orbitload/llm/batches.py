"""Helpers for operators that work on whole texts in Arrow batches and on stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orbitload.session import checkpoint_root


def map_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array], Sequence]], new_columns: str,
              text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with new columns computed from whole texts.

    ``start`` runs once in each task and returns the function from the texts of
    a batch to the new columns, in order. ``keep`` names the columns to carry
    along (default: all); those that clash with a new name are replaced.
    """
    added = T.StructType.fromDDL(new_columns)
    taken = {n.lower() for n in added.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([*(docs.schema[c] for c in kept), *added])
    kinds = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            new = work(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *(x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(new, kinds))],
                schema.names)

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def numbered(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with columns named by position, which clash with no result, and the new name of ``text``."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index(text)]


def raw(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()]


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """``frame`` written once as Parquet under the shared checkpoint folder, and read back.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
