"""Add a column computed in Python to every row, without a join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def with_text_column(
    docs: DataFrame, text: str, name: str, kind: DataType, start: Callable[[], Callable[[pa.Array], pa.Array]]
) -> DataFrame:
    """``docs`` with a column ``name`` made from ``text``; a column of that name is replaced.

    ``start`` runs once in each task and returns the function that turns texts into values.
    """
    docs = docs.withColumn(name, F.col(text).cast("string"))
    place = docs.columns.index(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            columns = batch.columns
            columns[place] = make(columns[place])
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    schema = StructType(docs.schema.fields)
    schema.fields[place].dataType = kind
    schema.fields[place].nullable = True
    return docs.mapInArrow(run, schema)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
