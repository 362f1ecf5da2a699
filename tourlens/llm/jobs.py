"""Corpus jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlens.llm.best_fit import pack_whole_documents
from tourlens.llm.collocations import collocations
from tourlens.llm.conversations import render_conversations
from tourlens.llm.language import held_out, identify_languages, train
from tourlens.llm.mixing import cycled_weights, mix_sources
from tourlens.llm.near_duplicates import near_duplicates
from tourlens.llm.neighbours import nearest_neighbours
from tourlens.llm.packing import pack_documents
from tourlens.llm.periodic_runs import collapse_runs
from tourlens.llm.pseudonyms import pseudonymize
from tourlens.llm.repeated_passages import remove_repeated_passages
from tourlens.llm.vector_duplicates import vector_duplicates
from tourlens.llm.web_archive import read_records, write_archive
from tourlens.session import new_location

TOKENIZER = "byte_bpe_50k.json"
LOWER_CASE_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@functools.cache
def _random_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret of the pseudonyms, from TOURLENS_PSEUDONYM_KEY.

    Without it every session has a random one, so its pseudonyms match those of no other session.
    """
    return os.environ.get("TOURLENS_PSEUDONYM_KEY") or _random_key()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus, as a digest."""
    kept = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    docs = _table(spark, tables_dir, "documents")
    return mix_sources(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation in its longest form, rendered for training."""
    return render_conversations(_table(spark, tables_dir, "conversations"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=2)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and read every record back through its index."""
    folder = new_location(spark, "archive")
    return read_records(write_archive(_table(spark, tables_dir, "pages"), folder), folder, payload=False)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, each piece with a checksum of its ids."""
    return with_checksums(pack_documents(_table(spark, tables_dir, "documents"), tokenizer_json()))


def with_checksums(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 2,048 tokens as possible, cut only where one is longer."""
    packed = pack_whole_documents(_table(spark, tables_dir, "documents"), tokenizer_json(LOWER_CASE_TOKENIZER))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """What repeats itself within each document: the most repetitive run, and digests of all runs and of the rest."""
    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(_table(spark, tables_dir, "documents"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonymize(_table(spark, tables_dir, "documents"), pseudonym_key()).select("doc_id", "text", "n_replaced")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least 0.93."""
    return vector_duplicates(_table(spark, tables_dir, "embeddings"))
