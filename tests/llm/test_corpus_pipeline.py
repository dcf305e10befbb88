"""The corpus pipeline: each stage's decisions, odd rows, and a whole run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from citypulse.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
FILTERS = corpus_pipeline.STAGES[:-1]


def test_whole_run(spark, tables):
    tokens = corpus_pipeline.run(spark, tables)
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert tokens.columns == ["doc_id", "lang", "source", "tokens", "n_tokens"]
    ids = [r["doc_id"] for r in tokens.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.5 * documents.count() < len(ids) < documents.count()
    assert tokens.where("n_tokens = 0 or n_tokens != size(tokens)").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_rows_and_clashing_columns(spark, tables, name, stage):
    long_text = "Many plain words about the weather and the harbour.\n" * 20_000
    rows = [(None, None, None, None, None), (1, None, "en", "a", 0), (2, "", "en", None, 0), (3, long_text, None, "b", 5), (4, long_text, "en", "b", 5), (4, long_text, "en", "b", 5)]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCUMENTS + ", id long, line string, tokens string")
    kept = stage(spark, docs, tables)
    assert {r["doc_id"] for r in kept.collect()} <= {None, 1, 2, 3, 4}
    if (name, stage) in FILTERS:
        assert kept.columns == docs.columns
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_stages_keep_clean_documents(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, documents, tables)
    prose = documents.where("n_chars > 200")
    assert known.where("n_chars > 200").count() >= 0.99 * prose.count()
    assert corpus_pipeline.remove_boilerplate(spark, documents, tables).count() == documents.count()


@pytest.mark.parametrize("unknown", ["de", "en"])
def test_documents_in_a_language_without_labels_go(spark, tables, unknown):
    documents = spark.read.parquet(f"{tables}/documents.parquet").withColumn("source", F.col("lang"))
    labelled = documents.withColumn("lang", F.when(F.col("lang") != unknown, F.col("lang"))).where("n_chars > 200")
    kept = {r["source"]: r["count"] for r in corpus_pipeline.keep_known_languages(spark, labelled, tables).groupBy("source").count().collect()}
    for row in labelled.groupBy("source").count().where("source is not null").collect():
        share = kept.get(row["source"], 0) / row["count"]
        assert share < 0.1 if row["source"] == unknown else share >= 0.99, row["source"]


def test_one_of_each_group_of_copies_stays(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    groups = queries.near_duplicates(spark, tables).select("component_id").distinct()
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, tables).select(F.col("doc_id").alias("component_id"))
    assert sorted(kept.collect()) == sorted(groups.collect())
