"""Token files: exact round trips, damage, and order across files."""

import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citypulse.llm import queries
from citypulse.llm.token_coding import BLOCK, decode_ids, encode_ids
from citypulse.llm.token_files import TokenFileWriter, read_documents, read_token_files, write_token_files


@pytest.mark.parametrize("size", [0, 1, 2, BLOCK, BLOCK + 1, 3 * BLOCK - 5])
@pytest.mark.parametrize("vocabulary", [1, 7, 60_000])
def test_coding_round_trip(size, vocabulary):
    ids = np.random.default_rng(size).integers(0, vocabulary, size).astype(np.int32)
    ids[size // 2 :] = np.resize(ids[: size // 5 + 1], size - size // 2)  # a repeating half
    assert np.array_equal(decode_ids(encode_ids(ids, vocabulary), vocabulary), ids)


def test_predictable_ids_take_little_room():
    ids = np.resize(np.arange(50, dtype=np.int32), 8 * BLOCK)
    assert sum(len(data) for _, data in encode_ids(ids, 60_000)) < len(ids) // 16


def test_blocks_share_what_they_know_of_ids():
    """Ids that come in no foreseeable order, but some far more often than others, take little more than their entropy."""
    rng = np.random.default_rng(0)
    ids = np.minimum(rng.geometric(0.02, 16 * BLOCK), 999).astype(np.int32) * 7
    counts = np.bincount(ids)
    entropy = -(counts[counts > 0] * np.log2(counts[counts > 0] / len(ids))).sum()
    blocks = encode_ids(ids, 7_000)
    assert sum(len(data) for _, data in blocks) * 8 < 1.05 * entropy
    assert np.array_equal(decode_ids(blocks, 7_000), ids)


def test_what_follows_an_id_is_known_everywhere():
    """Ids that follow each other in one order are foreseen, even if each of them comes only once in a stretch."""
    ids = np.resize(np.random.default_rng(0).permutation(3000).astype(np.int32), 1 << 18)
    blocks = encode_ids(ids, 3000)
    assert sum(len(data) for _, data in blocks) * 8 < len(ids)
    assert np.array_equal(decode_ids(blocks, 3000), ids)


def written(documents, vocabulary=100):
    out = io.BytesIO()
    writer = TokenFileWriter(out, vocabulary)
    for number, ids in documents:
        writer.add(number, np.array(ids, np.int32))
    writer.close()
    return out.getvalue()


def test_file_round_trip_and_damage():
    documents = [(None, []), (-3, [99, 0]), (5, []), (5, list(range(100)) * 100), (7, [1])]
    data = written(documents)
    assert [(number, ids.tolist()) for number, ids in read_documents(io.BytesIO(data))] == documents
    assert list(read_documents(io.BytesIO(written([])))) == []
    for place in (3, 40, len(data) // 2, len(data) - 60, len(data) - 3):
        with pytest.raises(Exception):
            list(read_documents(io.BytesIO(data[:place] + bytes([data[place] ^ 1]) + data[place + 1 :])))
    with pytest.raises(ValueError):
        list(read_documents(io.BytesIO(data[:-1])))
    with pytest.raises(ValueError):
        written([(1, [100])])


def test_documents_follow_each_other_across_files(spark, tmp_path):
    rows = [(i, [i % 90] * (i % 5), "x") for i in range(300)] + [(None, None, "y"), (4, [1], "z")]
    table = spark.createDataFrame(rows, "doc_id long, ids array<int>, id string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would else make one file
    try:
        files = write_token_files(table, f"file://{tmp_path}", F.col("ids"), 90)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = sorted(read_token_files(files).collect(), key=lambda r: (r["start"], r["n_tokens"]))
    assert files.count() > 1
    assert {(r["id"], tuple(r["tokens"])) for r in got} == {(number, tuple(ids or ())) for number, ids, _ in rows}
    assert [r["id"] for r in got if r["n_tokens"]] == sorted(number for number, ids, _ in rows if ids)
    assert all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(got, got[1:]))
    assert read_token_files(write_token_files(table.limit(0), f"file://{tmp_path}", F.col("ids"), 90)).count() == 0


def test_report_equals_the_library(spark, odd_tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    start, want = 0, []
    table = spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text")
    for number, text in sorted(table.collect(), key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((number, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = queries.token_files(spark, odd_tables)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, got.collect())) == want
