"""Prepare a table of documents for training: filter, clean, deduplicate, tokenise.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns token ids.  Between stages the
documents are written as Parquet, so a run that loses executors repeats one stage
at most, and each stage's result can be looked at.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.boilerplate import remove_widespread_lines
from citypulse.llm.decontamination import contaminated
from citypulse.llm.language import UNKNOWN, learn_profiles, least_known_score, predict_language
from citypulse.llm.near_duplicates import near_duplicate_groups
from citypulse.llm.queries import WORD_TOKENIZER
from citypulse.llm.tokens import encode, read_definition
from citypulse.workspace import new_output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter or unlike every language that the labelled documents teach."""
    profiles = learn_profiles(docs)
    judged = docs.withColumn("__judged", predict_language(F.col("text"), profiles))
    known = (F.col("__judged.lang") != UNKNOWN) & (F.col("__judged.score") >= least_known_score(docs, profiles))
    return judged.where(known).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many sources repeat out of the texts, all but their first occurrence."""
    return remove_widespread_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the least id; rows of one id are one document."""
    copies = near_duplicate_groups(docs, shingle_words=3, max_distance=3).where("doc_id != component_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    leaks = contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with a tokenizer from the folder that TOKENIZER_DIR names."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    encoded = docs.select("doc_id", "lang", "source", encode(F.col("text"), definition).alias("tokens"))
    return encoded.withColumn("n_tokens", F.size("tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", keep_known_languages),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = new_output_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{output}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
