"""Intermediate results kept as files that every executor can reach."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from perpflow.sources.tables import new_run_folder

# The folders written so far by the operator that is running.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder on the shared storage named
    by ``spark.checkpoint.dir``, and read back.

    This cuts the lineage: what reads the result neither repeats its work nor
    depends on the executors that did it.
    """
    folder = new_run_folder(df.sparkSession, label)
    written = _WRITTEN.get()
    if written is not None:
        written.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def leaves_only_result(label: str) -> Callable:
    """Store the result of an operator under ``label`` and delete the
    intermediate files that it wrote with ``stored``."""

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(*args: object, **settings: object) -> DataFrame:
            outer = _WRITTEN.set([])
            try:
                result = operator(*args, **settings)
                intermediate = _WRITTEN.get()
            finally:
                _WRITTEN.reset(outer)
            kept = stored(result, label)
            _delete(result.sparkSession, intermediate)
            return kept

        return run

    return decorate
