"""Every corpus operator run over a folder of tables.

Each function takes ``(spark, folder)`` and returns a DataFrame. Tokenizer files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tillroll
from tillroll.llm import (
    copied_words,
    domain_scores,
    embeddings,
    main_text,
    mixing,
    phrases,
    quality_rules,
    repeated_lines,
    repeated_text,
    sentencepieces,
    simhash,
    token_files,
)
from tillroll.sources.workspace import shared_root


def add_package_path(spark: SparkSession) -> None:
    """Tell Python workers where this package lies, as it may not be installed."""
    root = str(Path(tillroll.__file__).resolve().parent.parent)
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    add_package_path(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as grammar-compressed token files, read them back and describe each document."""
    path = f"{shared_root(spark)}/token_files/{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.token_file_digests(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.apply_quality_rules(table(spark, folder, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", *[t.measure for t in quality_rules.THRESHOLDS])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, and when and where in the training sequence it first comes."""
    mixed = mixing.plan_mix(table(spark, folder, "documents").select("doc_id", "source", "text"))
    columns = ["doc_id", "size", "source_size", "target", "taken", "copies"]
    placed = mixing.sequence_documents(mixed.select(*columns, "positions"))
    return placed.select(*columns, F.get("positions", F.lit(0)).alias("first_position"), "first_word")


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return sentencepieces.piece_digests(table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def close_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.group_close_vectors(table(spark, folder, "embeddings"))


def new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier run, with the number of copied runs and the longest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    lengths = F.transform("copied_runs", lambda run: run["last"] - run["first"] + 1)
    longest = F.coalesce(F.array_max(lengths), F.lit(0)).alias("longest_copied_run")
    columns = ["doc_id", "n_lines", "n_removed_lines", "text", F.size("copied_runs").alias("n_copied_runs"), longest]
    return repeated_lines.drop_repeated_lines(docs).select(*columns)


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled good and not toxic."""
    good = table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return domain_scores.score_documents(table(spark, folder, "documents"), good)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def new_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document holds."""
    return repeated_text.digest_new_text(table(spark, folder, "documents"))


def new_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of words that an earlier document holds."""
    return copied_words.digest_copied_words(table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words come together most markedly."""
    return phrases.top_phrases(table(spark, folder, "documents"))
