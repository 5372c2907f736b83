"""Checked append of a batch to a table with a fixed schema.

Columns bind by name, never by position. A row fits when each declared
non-NULL column is non-NULL and each value converts to its declared type;
rows that do not fit are written to ``append_rejects`` with the first reason
and the row as JSON, and never fail the batch. Fitting rows are appended
unchanged: repeats stay repeated and nothing is merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.sources.tables import Warehouse, table_schema


def check_rows(batch: DataFrame, name: str, required: Sequence[str]) -> DataFrame:
    """The batch bound to table ``name``'s schema by name, with a
    ``_misfit`` column naming the first problem of each row (NULL if none)
    and ``_row`` holding such a row as JSON."""
    schema = table_schema(name)
    have = dict(batch.dtypes)
    cells, problems = [], []
    for f in schema.fields:
        if f.name in have:
            src = F.col(f.name)
            value = src if have[f.name] == f.dataType.simpleString() else src.try_cast(f.dataType)
            problems.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"type:{f.name}")))
        else:
            value = F.lit(None).cast(f.dataType)
        if f.name in required:
            problems.append(F.when(value.isNull(), F.lit(f"null:{f.name}")))
        cells.append(value.alias(f.name))
    misfit = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    return batch.select(*cells, misfit.alias("_misfit"), F.when(misfit.isNotNull(), F.to_json(F.struct(*batch.columns))).alias("_row"))


def append_checked(out: Warehouse, name: str, batch: DataFrame, required: Sequence[str],
                   written_ms: int, write_id: str | None = None) -> str:
    """Append the fitting rows of ``batch`` to ``name`` and report the rest.

    Both writes come from one checked, persisted pass over the batch. Returns
    the write id of the append.
    """
    checked = check_rows(batch, name, required).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = checked.where(F.col("_misfit").isNull()).drop("_misfit", "_row")
        wid = out.append(name, fits, write_id=write_id)
        misfits = checked.where(F.col("_misfit").isNotNull()).select(
            F.lit(name).alias("table_name"),
            F.col("_misfit").alias("reason"),
            F.col("_row").alias("row_json"),
            F.lit(written_ms).cast("long").alias("written_ms"),
        )
        out.append("append_rejects", misfits, write_id=wid, stamp_ms=written_ms)
    finally:
        checked.unpersist()
    return wid
