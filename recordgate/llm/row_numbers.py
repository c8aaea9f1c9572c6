"""Numbers that tell the rows of a table apart where ``doc_id`` doesn't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.session import ensure_checkpoint_dir


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a bigint ``row`` that no two rows share, in the order of ``doc_id``.

    It is ``doc_id`` itself if every row has one of its own. If some are repeated or NULL, the rows
    are sorted and counted, those without ``doc_id`` last, and checkpointed, since
    rows that are wholly equal would be numbered otherwise each time.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if shared.isEmpty():
        return docs.withColumn("row", F.col("doc_id").cast("bigint"))
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    return docs.orderBy(*order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
