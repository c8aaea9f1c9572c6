"""Prepare a document corpus for training a language model.

Five stages run one after the other, each over all documents that the one before it kept. A
stage's result is written as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.language import LanguageModel
from recordgate.llm.near_copies import near_copies
from recordgate.llm.packing import pack_documents
from recordgate.llm.queries import WORD_VOCABULARY
from recordgate.llm.repeated_passages import remove_repeated_passages
from recordgate.llm.row_numbers import number_rows
from recordgate.llm.text_quality import quality_verdicts
from recordgate.llm.token_automaton import vocabulary_path
from recordgate.session import new_run_dir
from recordgate.sources.readers import table_path


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that ``judge`` keeps. It sees row numbers as ``doc_id``, so each row has a verdict of its own."""
    rows = number_rows(docs)
    verdicts = judge(rows.withColumn("doc_id", F.col("row")))
    return rows.join(verdicts.where("kept").select(F.col("doc_id").alias("row")), "row", "left_semi").select(docs.columns)


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _kept(docs, quality_verdicts)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is far from every language that the corpus is labelled with."""
    model = LanguageModel.fit(docs)
    return _kept(docs, lambda rows: model.predict(rows).withColumnRenamed("accepted", "kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return _kept(docs, near_copies)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occurred in an earlier document; lengths follow the new text."""
    rows = number_rows(docs)
    texts = remove_repeated_passages(rows.withColumn("doc_id", F.col("row"))).selectExpr(
        "doc_id AS row", "text", "char_length(text) AS n_chars")
    return rows.drop("text", "n_chars").join(texts, "row").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("quality rules", keep_sound_texts),
    ("language", keep_known_languages),
    ("near-copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
