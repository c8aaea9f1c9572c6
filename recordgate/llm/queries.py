"""Query entry points over the text tables; each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.language import LanguageModel
from recordgate.llm.near_copies import near_copies
from recordgate.llm.packing import pack_documents
from recordgate.llm.page_text import extract_main_text
from recordgate.llm.phrases import mine_phrases
from recordgate.llm.repeated_passages import remove_repeated_passages
from recordgate.llm.similar_vectors import link_similar_vectors
from recordgate.llm.source_audit import audit_sources
from recordgate.llm.text_quality import quality_verdicts
from recordgate.llm.token_automaton import token_round_trip, vocabulary_path
from recordgate.llm.token_counts import count_tokens
from recordgate.llm.toxicity import ToxicityModel
from recordgate.sources.readers import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that repeat 100-byte strings met earlier, and what is left without them."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"), with_text=False).drop("text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, to size context windows and budgets."""
    return count_tokens(_table(spark, tables_dir, "documents"), vocabulary_path(BYTE_VOCABULARY))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return link_similar_vectors(_table(spark, tables_dir, "embeddings"))


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their five-word shingles."""
    return near_copies(_table(spark, tables_dir, "documents"), percent=85)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether quality rules keep it."""
    return quality_verdicts(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones.

    The quarter with crc32(doc_id) mod 4 = 2 is held out, so that accuracy can be measured on it.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = LanguageModel.fit(docs.where(~held_out)).predict(docs)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 4096 tokens."""
    packed = pack_documents(_table(spark, tables_dir, "documents"), vocabulary_path(WORD_VOCABULARY))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return token_round_trip(_table(spark, tables_dir, "documents"), vocabulary_path(WORD_VOCABULARY)).drop("ids")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that set each apart."""
    return audit_sources(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each document to be toxic, with the toxic spans, learned from four fifths of the labels.

    The fifth with crc32(doc_id) mod 5 = 0 is held out, so that accuracy can be measured on it.
    """
    docs, held_out = _table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = ToxicityModel.fit(docs, _table(spark, tables_dir, "labels").where(~held_out)).score(docs)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases whose words belong together, per language."""
    return mine_phrases(_table(spark, tables_dir, "documents"))
