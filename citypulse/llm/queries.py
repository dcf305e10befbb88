"""The operators applied to the whole tables of one folder.

Long results are reported by digest, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.boilerplate import remove_widespread_lines
from citypulse.llm.conversation_repair import digest_turns, repair_conversations
from citypulse.llm.decontamination import contained_items
from citypulse.llm.language import learn_profiles, predict_language
from citypulse.llm.near_duplicates import near_duplicate_groups
from citypulse.llm.nearest import nearest_vectors
from citypulse.llm.periodic_runs import periodic_runs
from citypulse.llm.personal_data import KINDS as PERSONAL_KINDS
from citypulse.llm.personal_data import personal_spans
from citypulse.llm.secret_scan import secret_spans
from citypulse.llm.token_files import read_token_files, write_token_files
from citypulse.llm.token_merging import encode_together
from citypulse.llm.tokens import decode, encode, read_definition, vocabulary_size
from citypulse.llm.url_filter import filter_urls
from citypulse.llm.web_archive import read_archives, write_archives
from citypulse.workspace import new_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2  # token id that stands after each document in token files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each base kind, a digest of their spans, and all spans as text."""
    def of(*some: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*some))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*kinds)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the least id of its group of near copies."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of their decoded text.

    The tokenizer's file is looked up in the folder that TOKENIZER_DIR names.
    """
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    encoded = _table(spark, folder, "documents").select("doc_id", encode(F.col("text"), definition).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("tokens"), definition), 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts, digest and spans."""
    documents = _table(spark, folder, "documents")
    return _span_report(documents.select("doc_id", secret_spans(F.col("text")).alias("found")), ("assign", "access", "hex"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the rest is marked as held out."""
    documents = _table(spark, folder, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 3 = 1"))
    profiles = learn_profiles(documents.where("not held_out"))
    judged = documents.select("doc_id", "held_out", predict_language(F.col("text"), profiles).alias("judged"))
    return judged.select("doc_id", "held_out", F.col("judged.lang").alias("lang_pred"), F.col("judged.score").alias("score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return filter_urls(_table(spark, folder, "pages"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and report each page's record."""
    archives = write_archives(_table(spark, folder, "pages"), new_output_dir(spark, "web-archive"))
    records = read_archives(archives, payloads=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, digest and spans."""
    found = personal_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_report(found, PERSONAL_KINDS)


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that many sources repeat, and how many those were."""
    cleaned = remove_widespread_lines(_table(spark, folder, "documents"), count_col="n_removed")
    return cleaned.select("doc_id", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the number of edits."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: how many, the longest one, and digests of all and of the text without repeats.

    The longest run is the first of equally long ones; documents without a run have NULLs.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair, and a digest of the repaired turns."""
    reports, repaired = repair_conversations(rows)
    return reports.join(digest_turns(repaired), "conv_id")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files, read them back, and report each document's place, length and checksum."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    encode_texts = partial(encode_together, definition=definition, end=END_OF_DOCUMENT)
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    folder = new_output_dir(spark, "token-files")
    files = write_token_files(documents, folder, F.col("text"), vocabulary_size(definition), encode=encode_texts)
    return read_token_files(files, tokens=False).drop("tokens").withColumnRenamed("id", "doc_id")
