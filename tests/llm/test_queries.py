"""Every query over whole tables, also over tables with nulls and repeated rows."""

import pytest

from citypulse.llm import queries

REPORTS = {
    queries.near_duplicates: ("documents", ["doc_id", "fingerprint", "component_id"]),
    queries.token_digests: ("documents", ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    queries.texts_without_boilerplate: ("documents", ["doc_id", "n_removed", "text"]),
    queries.secrets: ("documents", ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    queries.languages: ("documents", ["doc_id", "held_out", "lang_pred", "score"]),
    queries.url_verdicts: ("pages", ["page_id", "host", "path", "rule", "verdict", "pattern"]),
    queries.archived_pages: ("pages", ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]),
    queries.personal_data: ("documents", ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]),
}


@pytest.mark.parametrize("query", REPORTS, ids=lambda q: q.__name__)
def test_one_row_for_each_row_of_odd_tables(spark, odd_tables, query):
    table, columns = REPORTS[query]
    result = query(spark, odd_tables)
    assert result.columns == columns
    assert result.count() == spark.read.parquet(f"{odd_tables}/{table}.parquet").count()


def test_searches_run_on_odd_tables(spark, odd_tables):
    assert queries.nearest_neighbours(spark, odd_tables).columns == ["query_id", "rank", "vec_id", "score"]
    assert queries.nearest_neighbours(spark, odd_tables).count() > 0
    assert queries.benchmark_leaks(spark, odd_tables).count() > 0
