"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kalaplan.session import new_work_folder, ship_package

SLICE_BYTES = 4_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written table.

    A lost executor then costs a re-read, not a recomputation, and jobs that use
    the rows several times compute them once. Row ids given out before the write
    stay fixed after it."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, keep: list[str] | None) -> DataFrame:
    """The rows as a struct ``row`` of the columns to return, beside their ``text``.

    Packing the input's columns keeps names that an operator adds from clashing
    with them. A null text is the empty text."""
    columns = docs.columns if keep is None else keep
    return docs.select(F.struct(*[docs[c] for c in columns]).alias("row"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))


def map_texts(docs: DataFrame, make, fields: list[T.StructField], keep: list[str] | None = None,
              column: str = "text") -> DataFrame:
    """Add columns computed in Python from each row's text; other columns pass through in ``row``.

    ``make()`` is called once per task and returns a function from a list of
    texts to one list of values per field. Rows are handed over in slices of a
    few megabytes, so memory does not grow with the Arrow batch or the results."""
    ship_package(docs.sparkSession)
    columns = docs.columns if keep is None else keep
    packed = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"),
                         F.coalesce(docs[column], F.lit("")).alias("text"))
    schema = T.StructType([packed.schema["row"], *fields])
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        work = make()
        for batch in batches:
            step = max(1, int(len(batch) * SLICE_BYTES / max(batch.nbytes, 1)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                values = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(v, t) for v, t in zip(values, types)]],
                    names=schema.fieldNames())

    return packed.mapInArrow(run, schema)
