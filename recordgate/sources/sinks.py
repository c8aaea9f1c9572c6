"""Sinks: snapshots, appends, range-clustered tables and headed CSV.

A ``Target`` is either a folder (``path``) or a catalog table (``table``). Rows
written are counted on the stored table afterwards; for Parquet that count comes
from file footers, not from a second pass over the data.

Parquet folder overwrites are not transactional: a reader that lists the folder
while a write is committing can see a partial table. Use catalog tables on a
transactional format where that matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Marker written for NULL in CSV, so that an empty string stays distinguishable.
CSV_NULL = "\\N"
# Texts that are that marker, after any backslashes, are written with one more backslash.
_MARKER_TEXT = r"^\\+N\z"
_ESCAPED_MARKER = r"^\\\\+N\z"


@dataclass(frozen=True)
class Target:
    """Where a table lives: a folder path or a catalog table name, in a given format."""

    path: str | None = None
    table: str | None = None
    fmt: str = "parquet"

    def __post_init__(self) -> None:
        if (self.path is None) == (self.table is None):
            raise ValueError("give exactly one of path or table")

    def exists(self, spark: SparkSession) -> bool:
        if self.table is not None:
            return spark.catalog.tableExists(self.table)
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.table is not None:
            return spark.table(self.table)
        return spark.read.format(self.fmt).load(self.path)


def _save(writer, target: Target) -> None:
    writer = writer.format(target.fmt)
    if target.table is not None:
        writer.saveAsTable(target.table)
    else:
        writer.save(target.path)


def stored_rows(target: Target, spark: SparkSession) -> int:
    return int(target.read(spark).count())


def overwrite(df: DataFrame, target: Target) -> int:
    """Replace the table with ``df``; returns the number of rows stored."""
    _save(df.write.mode("overwrite"), target)
    return stored_rows(target, df.sparkSession)


def append(df: DataFrame, target: Target) -> int:
    """Add ``df``'s rows, keeping every earlier row; returns the number of rows added."""
    spark = df.sparkSession
    before = stored_rows(target, spark) if target.exists(spark) else 0
    _save(df.write.mode("append"), target)
    return stored_rows(target, spark) - before


def append_new(df: DataFrame, target: Target, key: str, among: Column | None = None) -> DataFrame:
    """Append the rows whose ``key`` the table does not hold yet; return exactly those rows.

    The new rows are found by a left anti join on the key and checkpointed before
    the append, so the returned frame stays the appended set after the table has
    grown. ``among`` narrows the stored rows that can hold one of the keys.
    Assumes a single writer per table.
    """
    spark = df.sparkSession
    if target.exists(spark):
        held = target.read(spark)
        held = (held if among is None else held.where(among)).select(key)
        new_rows = df.join(held, on=key, how="left_anti")
    else:
        new_rows = df
    from recordgate.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    new_rows = new_rows.checkpoint(eager=True)
    append(new_rows, target)
    return new_rows


def clustered_overwrite(df: DataFrame, target: Target, cluster_by: Sequence[str],
                        files: int | None = None, tie_breaker: str | None = None) -> int:
    """Replace the table with files laid out by ranges of ``cluster_by``.

    Range partitioning gives each file a contiguous, non-overlapping range of the
    key (NULLs first), and sorting within files tightens the Parquet min/max
    statistics, so a filter on the keys skips most files. A ``tie_breaker`` column
    (a unique key) extends the range key so that one very common key value is split
    over several files instead of being written by one task; files then share only
    boundary values.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_key = [*cluster_by, *([tie_breaker] if tie_breaker else [])]
    laid_out = df.repartitionByRange(n, *range_key).sortWithinPartitions(*range_key)
    return overwrite(laid_out, target)


def _text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def _csv_writer(df: DataFrame, null_text: str):
    if null_text == CSV_NULL:
        df = df.withColumns({c: F.when(F.col(c).rlike(_MARKER_TEXT), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c))
                             for c in _text_columns(df.schema)})
    return (
        df.write.option("header", True)
        .option("escape", '"')
        .option("nullValue", null_text)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("dateFormat", "yyyy-MM-dd")
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False, null_text: str = CSV_NULL) -> str:
    """Write headed CSV that reads back to the same values with ``read_csv_back``.

    Text keeps its spaces, quotes double, NULL is written as ``\\N`` and the empty
    string as ``""``. ``single_file`` is for small summaries only: it funnels the
    rows through one task. With an empty ``null_text`` NULL is an empty field, as source
    systems write it; empty strings then read as NULL.
    """
    if single_file:
        df = df.coalesce(1)
    _csv_writer(df, null_text).mode("overwrite").csv(path)
    return path


def read_csv_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` under declared types."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return df.withColumns({c: F.when(F.col(c).rlike(_ESCAPED_MARKER), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c))
                           for c in _text_columns(schema)})


def write_row_counts(counts: dict[str, int]) -> str:
    """One line per layer: ``layer: rows``."""
    return "\n".join(f"{layer}: {rows}" for layer, rows in counts.items())
