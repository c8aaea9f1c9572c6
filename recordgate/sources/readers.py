"""Readers: feeds under their declared schema, CSV scans and streaming scans.

A declared column that is missing or has another type fails the read at once,
before any job runs. Timestamps stored without a zone are UTC wall-clock times and
are turned into instants (see ``utc_timestamp``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from recordgate.functions.columns import utc_timestamp
from recordgate.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A declared column is missing from the data or has another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, checking names and types.

    A timestamp may be stored with or without a zone; either becomes ``timestamp``.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for f in schema.fields:
        if f.name not in actual:
            raise SchemaMismatch(f"missing column {f.name!r}; found {sorted(actual)}")
        found = actual[f.name]
        if isinstance(f.dataType, TimestampType) and isinstance(found, (TimestampType, TimestampNTZType)):
            columns.append(utc_timestamp(f.name, found).alias(f.name))
        elif found != f.dataType:
            raise SchemaMismatch(
                f"column {f.name!r} has type {found.simpleString()}, declared {f.dataType.simpleString()}"
            )
        else:
            columns.append(F.col(f.name))
    return df.select(*columns)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None,
               stored_filter: Callable[[StructType], Column] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` under its declared schema.

    ``stored_filter`` builds a predicate from the stored schema; it is applied before
    any conversion so that it reaches the Parquet scan.
    """
    schema = schema or TABLE_SCHEMAS[name]
    raw = spark.read.parquet(table_path(tables_dir, name))
    if stored_filter is not None:
        raw = raw.where(stored_filter(raw.schema))
    return conform_to_schema(raw, schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             corrupt_column: str | None = None, multi_line: bool = False,
             generated_key: str | None = None) -> DataFrame:
    """Scan headed CSV as it is: with a declared schema, or with inferred types.

    A schema is bound by the header's names, whatever their order; other columns of the
    file are left out. A cell that does not parse becomes NULL and, if
    ``corrupt_column`` is given, the raw line is kept there so a rule can block it.
    If the file lacks ``generated_key``, rows get a unique number there. Text is not trimmed.
    Set ``multi_line`` if cells hold line breaks; such files are read by one task each.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    declared = {f.name: f for f in schema.fields}
    found = reader.csv(path).columns
    if missing := set(declared) - set(found) - {generated_key}:
        raise SchemaMismatch(f"missing columns {sorted(missing)}; found {sorted(found)}")
    result = [F.col(f.name) if f.name in found else (F.monotonically_increasing_id() + 1).cast(f.dataType).alias(f.name)
              for f in schema.fields]
    schema = StructType([declared.get(c, StructField(c, StringType(), True)) for c in found])
    if corrupt_column:
        result.append(F.col(corrupt_column))
        schema = StructType(schema.fields + [StructField(corrupt_column, StringType(), True)])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path).select(*result)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed's Parquet files as a stream under the declared schema.

    The stream takes ``<name>.parquet`` and later deliveries ``<name>-*.parquet`` in
    ``tables_dir``, each a file or a folder of files, so new ones are picked up as they land.
    Streaming state of the session is kept on disk, since it grows with the feed.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    path = f"{tables_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_to_schema(reader.parquet(path), TABLE_SCHEMAS[name])
