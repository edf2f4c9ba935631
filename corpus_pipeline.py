"""A corpus made ready for training: five stages from raw documents to packed sequences.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``.
Every stage reads the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.llm import language_crf, line_templates, packing, simhash, surrogates
from ledgerstream.llm.staging import staged


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with n_chars as the new text has it."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language: those without any letter go."""
    model = language_crf.fit_on(docs)
    found = language_crf.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != language_crf.UNDETERMINED).select(*docs.columns) if model else docs


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across the corpus."""
    return _with_text(line_templates.drop_recurring_lines(docs), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return _with_text(surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark)), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, each piece with its place in a training sequence."""
    # The workers of all stages are the same processes, so what this one keeps is memory that the others lack.
    return packing.pack_documents(docs, remembered_words=200_000)


STAGES = [
    ("language identification", known_languages),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_copies),
    ("personal data surrogates", without_personal_data),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
