"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.config import new_run_dir

# Text that one step of an Arrow operator holds as Python objects at a time.
SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, which ends its lineage."""
    spark = frame.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Spark lowers pure ASCII much faster than it translates single characters.
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, letters, letters.lower())).otherwise(F.lower(text))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes (of text) or values (of lists), one row at least."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_text_columns(
    frame: DataFrame,
    text: str,
    added: T.StructType,
    prepare: Callable[[], Callable[[list[str]], list[list]]],
) -> DataFrame:
    """Add columns that Python code makes from a text column, slice by slice.

    ``prepare`` runs once per task and returns a function from a list of texts
    (null as the empty text) to one list of values per added column.  Added
    columns replace existing ones of the same name; all others pass through.
    """
    clashing = {f.name.lower() for f in added}
    kept = frame.drop(*[c for c in frame.columns if c.lower() in clashing])
    schema = T.StructType([*kept.schema.fields, *added.fields])
    types = [_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = prepare()
        for batch in batches:
            for part in slices(batch, text):
                values = make([x or "" for x in part.column(text).to_numpy(zero_copy_only=False)])
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=schema.names)

    return kept.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
