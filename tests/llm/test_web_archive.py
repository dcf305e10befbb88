"""Web archives: exact round trips, shared payloads, and damaged files."""

import io

import pytest
import zstandard

from citypulse.llm.web_archive import format_record, parse_record, payload_digest, read_archives, read_records, write_archives

ROWS = "page_id long, url string, html string, id long, digest string"
PAGES = [
    (4, "http://a/", "<p>same</p>"), (2, "http://b/ x\r\ny", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://c/", None), (3, "", ""),
    (-5, "http://ü/", "Ünï🙂\r\n\r\nWARC/1.1\r\n"), (7, "http://d/", "long " * 400_000), (8, "u", "\x00"),
]


def written(spark, rows, folder, **options):
    pages = spark.createDataFrame([(*r, 0, "d") for r in rows], ROWS)
    return write_archives(pages, f"file://{folder}", **options)


def test_round_trip(spark, tmp_path):
    records = {r["id"]: r for r in read_archives(written(spark, PAGES, tmp_path)).collect()}
    first = {}
    for number, _, html in sorted(PAGES, key=lambda r: r[0]):
        body = (html or "").encode()
        record, original = records.pop(number), first.setdefault(body, number)
        assert (record["payload_bytes"], record["payload_digest"]) == (len(body), payload_digest(body))
        if original == number:
            assert (record["record_type"], record["refers_to"], bytes(record["payload"])) == ("response", None, body)
        else:
            assert (record["record_type"], record["refers_to"], record["payload"]) == ("revisit", original, None)
    assert not records


def test_missing_and_repeated_ids(spark, tmp_path):
    pages = [(None, "u", "same"), (3, "u", "same"), (3, "v", "same"), (None, "u", "other"), (None, "u", "other")]
    rows = read_archives(written(spark, pages, tmp_path)).collect()
    got = sorted((r["id"] is None, r["record_type"], r["refers_to"] or 0, bytes(r["payload"] or b"")) for r in rows)
    assert got == [(False, "response", 0, b"same")] * 2 + [(True, "response", 0, b"other")] * 2 + [(True, "revisit", 3, b"")]


def test_small_payloads_are_not_shared(spark, tmp_path):
    records = read_archives(written(spark, PAGES, tmp_path, least_shared=12), payloads=False).collect()
    assert {r["record_type"] for r in records} == {"response"}


def test_pages_of_a_table(spark, tables, tmp_path):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    records = read_archives(write_archives(pages, f"file://{tmp_path}"))
    texts = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    got = {r["id"]: r for r in records.collect()}
    assert got.keys() == texts.keys()
    for number, record in got.items():
        payload = got[record["refers_to"]]["payload"] if record["refers_to"] is not None else record["payload"]
        assert bytes(payload) == texts[number]


def test_empty_table(spark, tmp_path):
    assert read_archives(written(spark, [], tmp_path)).collect() == []


def test_damaged_archives_are_errors():
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    record = format_record(1, "http://a/", b"payload", None, "2020-01-01T00:00:00Z")
    whole = compress(record)
    assert [r["payload"] for r in read_records(io.BytesIO(whole * 2))] == [b"payload"] * 2
    for damaged in (whole[:-3], whole + whole[:5], compress(record[:-2]), compress(record.replace(b"payload", b"paylaod")), compress(b"no record")):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_records(io.BytesIO(damaged)))
    with pytest.raises(ValueError, match="missing headers"):
        parse_record(record.replace(b"WARC-Date", b"WARC-Dote"))
