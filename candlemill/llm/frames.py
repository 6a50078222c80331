"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.execution import materialize
from candlemill.llm.texts import iter_batch_slices

SPANS = "array<struct<start: long, end: long>>"

_SAMPLE_HASH_RANGE = 2**62


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def annotate(
    df: DataFrame,
    batch_fn: Callable[..., dict[str, object]],
    schema: str,
    text: Column,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns with the same names.

    ``batch_fn`` receives ``text`` and ``extra_columns`` as Arrow arrays, a few megabytes of whole texts at a time, and
    returns the new columns by name. All other columns stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for batch_slice in iter_batch_slices(inputs[0]):
                columns = batch_fn(*(values[batch_slice] for values in inputs))
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in field_names], field_names
                )

    # Mark the UDF as nondeterministic, or a filter on its result would make the optimizer evaluate it twice.
    annotate_udf = F.arrow_udf(annotate_batches, return_type).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate([text, *extra_columns]))
    )
    result_column = temp_column_name("measured")
    new_columns = {name: F.col(result_column)[name] for name in field_names}
    return (
        df.withColumn(result_column, annotate_udf(input_struct))
        .withColumns(new_columns)
        .drop(result_column)
    )


def deduplicate_by_id(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the greatest ``text_column`` value.

    The duplicate check reads only the id column, so full rows are not shuffled when ids are already unique.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(F.col(id_column).alias("id")).count().filter("count > 1").isEmpty():
        return df
    row_number_column = temp_column_name("place")
    window = Window.partitionBy(id_column).orderBy(F.col(text_column).desc_nulls_last())
    return (
        df.withColumn(row_number_column, F.row_number().over(window))
        .filter(F.col(row_number_column) == 1)
        .drop(row_number_column)
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately delete its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection runs, so a job with several heavy stages would need
    enough disk space for all of them at once.
    """
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``total_rows`` rows by lowest hash of ``key``, adding the hash as ``lot``.

    Hashes very unlikely to be selected are filtered out during the scan, so the data collected into a single task
    does not grow with the input.
    """
    cutoff = min(
        _SAMPLE_HASH_RANGE * (2 * max_rows + 100) // max(total_rows, 1),
        _SAMPLE_HASH_RANGE,
    )
    hashed_df = df.withColumn("lot", F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE)))
    return hashed_df.filter(F.col("lot") < cutoff).orderBy("lot").limit(max_rows)
