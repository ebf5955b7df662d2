"""Prepares a text corpus for training, from raw documents to token pieces.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns
of the table ``documents``; the last one adds their pieces. Between stages the documents are
written to the shared folder and read back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved, table, vocabulary_file
from pricelens.llm.fertility import kept_documents
from pricelens.llm.line_dedup import without_repeated_lines
from pricelens.llm.mixing import mixed_documents
from pricelens.llm.near_copies import link_copies
from pricelens.llm.pieces import encoded

VOCABULARY = "piece_bpe_32k.model"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return kept_documents(docs, vocabulary_file(VOCABULARY))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those that had nothing else go."""
    rest = without_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    first = link_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, dealt to shards and shuffled."""
    return mixed_documents(docs).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the pieces of their texts."""
    return encoded(docs, vocabulary_file(VOCABULARY))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
