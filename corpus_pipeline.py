"""From raw documents to packed training sequences, stage by stage.

``run`` applies ``STAGES`` to a folder's ``documents``; each stage's result is stored and
read again.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import language, mixing, packing, repeats, shingle_sets
from cardwatch.llm.tokens import default_tokenizer
from cardwatch.session import materialize
from cardwatch.sources.tables import read_table


def _without(docs: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``gone``, which is stored first so that its size decides how to join."""
    gone = materialize(docs.sparkSession, gone.select(F.col("doc_id").alias("gone")), name)
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone"]), "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is missing or in no known language."""
    return _without(docs, language.identify_documents(docs).where("not kept"), "pipeline_languages")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share at least 80 % of their 5-word shingles, directly or through others, keep the one with the smallest id."""
    groups = shingle_sets.near_groups(docs, n=5, similarity=0.8, least_part=3)
    return _without(docs, groups.where("doc_id <> component_id"), "pipeline_copies")


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id holds too; documents left without words go."""
    cut = repeats.remove_repeats(docs, length=50).where("n_removed = 0 or kept <> ''")
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words of each source by its weight; a document taken several times has several rows."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048."""
    return packing.pack(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("languages", known_languages),
    ("near copies", distinct_documents),
    ("repeated passages", unrepeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, data_dir)
