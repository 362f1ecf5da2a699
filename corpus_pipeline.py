"""From raw documents to packed training sequences, stage by stage.

    python corpus_pipeline.py TABLES_DIR OUTPUT

Each stage takes the session, the documents that the stage before kept, and the folder of the
tables. Its result is written to the cluster's shared folder and read again by the next one.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlens.llm.jobs import pseudonym_key, tokenizer_json, with_checksums
from tourlens.llm.language import UNDETERMINED, identify_languages, train
from tourlens.llm.mixing import cycled_weights, take_mix
from tourlens.llm.near_duplicates import near_duplicates
from tourlens.llm.packing import pack_documents
from tourlens.llm.pseudonyms import pseudonymize
from tourlens.llm.storage import numbered, stored


# Held-out documents of one language scored 0.47 or more, and those that mix four languages 0.3 to 0.4.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language is found, or none that the model is at all sure of.

    The language found fills in ``lang`` only where that is missing.
    """
    # Numbered names can't clash with the columns that the model adds.
    names = {name: f"column{i}" for i, name in enumerate(docs.columns)}
    given = docs.select(*[F.col(f"`{name}`").alias(short) for name, short in names.items()], F.col("text"))
    found = identify_languages(given, train(docs), keep=list(names.values()))
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    found = found.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred"))
    return found.select(*[F.col(short).alias(name) for name, short in names.items()])


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 80 % alike).

    Every row is a document of its own, also where ``doc_id`` is null or repeats.
    """
    row = max(docs.columns, key=len) + "_row"  # longer than any name, so new
    rows = numbered(docs, row)
    gone = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias(row))
    return rows.join(gone, row, "left_anti").select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymize(docs, pseudonym_key()).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source what its weight asks for: documents go, stay, are cut or repeat."""
    return take_mix(docs, cycled_weights(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into sequences of 2,048 tokens."""
    return with_checksums(pack_documents(docs, tokenizer_json()))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("private_data", without_private_data),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
