"""Write documents' token ids as compact binary files in order of document, and read them back.

A file holds, one after the other:

* ``TOKENS03`` and the size of the vocabulary;
* groups of coded blocks (see ``token_coding``), each with its numbers of ids and bytes
  and the CRC-32 of its ids as little-endian unsigned 32-bit integers; the first block of a
  group has no ids, but the numbers that are needed to read the other;
* an index of documents and their numbers of ids, as an Arrow stream;
* the index's place, length and CRC-32.

Every group can be checked by itself, and none depends on another.  Files lie in a
folder that all executors reach: a local path, or any URI that pyarrow's file systems open.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.graph import materialize
from citypulse.llm.token_coding import BLOCK, LANES, decode_ids, encode_ids

MAGIC = b"TOKENS03"
HEAD, GROUP, BLOCK_HEAD, TAIL = struct.Struct("<8sI"), struct.Struct("<I"), struct.Struct("<III"), struct.Struct("<QQI")
GROUP_IDS = BLOCK * LANES
FILE_IDS = 1 << 28  # a file is closed once it has more ids than this
MANIFEST = "path string, part long, documents long, tokens long"
INDEX = pa.schema([("id", pa.int64()), ("size", pa.int64())])


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


class TokenFileWriter:
    """Writes one file; ``add`` takes documents in order."""

    def __init__(self, out: BinaryIO, vocabulary: int):
        self.out, self.vocabulary = out, vocabulary
        self.held: list[np.ndarray] = []
        self.waiting = self.tokens = 0
        self.documents: list[tuple[int | None, int]] = []
        self.place = out.write(HEAD.pack(MAGIC, vocabulary))

    def add(self, number: int | None, ids: np.ndarray) -> None:
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.vocabulary:
            raise ValueError(f"document {number} has ids outside the vocabulary of {self.vocabulary}")
        self.documents.append((number, len(ids)))
        self.held.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        if self.waiting >= GROUP_IDS:
            ids = np.concatenate(self.held)
            whole = len(ids) // GROUP_IDS * GROUP_IDS
            for start in range(0, whole, GROUP_IDS):
                self._write_group(ids[start : start + GROUP_IDS])
            self.held, self.waiting = [ids[whole:]], len(ids) - whole

    def _write_group(self, ids: np.ndarray) -> None:
        blocks, start = encode_ids(ids, self.vocabulary), 0
        self.place += self.out.write(GROUP.pack(len(blocks)))
        for size, data in blocks:
            self.place += self.out.write(BLOCK_HEAD.pack(size, len(data), _crc(ids[start : start + size])) + data)
            start += size

    def close(self) -> None:
        if self.waiting:
            self._write_group(np.concatenate(self.held))
        sink = pa.BufferOutputStream()
        numbers, sizes = zip(*self.documents) if self.documents else ((), ())
        with pa.ipc.new_stream(sink, INDEX, options=pa.ipc.IpcWriteOptions(compression="zstd")) as index:
            index.write_batch(pa.record_batch([pa.array(numbers, pa.int64()), pa.array(sizes, pa.int64())], schema=INDEX))
        index = sink.getvalue().to_pybytes()
        self.out.write(index + TAIL.pack(self.place, len(index), zlib.crc32(index)))


def read_documents(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of one file with their ids; damage anywhere is an error."""
    stream.seek(0, 2)
    end = stream.tell()
    if end < HEAD.size + TAIL.size:
        raise ValueError("the file is cut off")
    stream.seek(end - TAIL.size)
    place, length, crc = TAIL.unpack(stream.read(TAIL.size))
    if place + length + TAIL.size != end:
        raise ValueError("the file is cut off")
    stream.seek(place)
    index = stream.read(length)
    if zlib.crc32(index) != crc:
        raise ValueError("the index is damaged")
    numbers, sizes = (column.to_pylist() for column in pa.ipc.open_stream(index).read_all().columns)
    stream.seek(0)
    magic, vocabulary = HEAD.unpack(stream.read(HEAD.size))
    if magic != MAGIC:
        raise ValueError("no token file")
    held, waiting = [], 0
    for number, size in zip(numbers, sizes):
        while waiting < size:
            held.append(_read_group(stream, vocabulary))
            waiting += len(held[-1])
        ids = np.concatenate(held) if len(held) > 1 else held[0] if held else np.empty(0, np.int32)
        yield number, ids[:size]
        held, waiting = [ids[size:]], waiting - size
    if waiting or stream.tell() != place:
        raise ValueError("there are more ids than the documents have")


def _read_group(stream: BinaryIO, vocabulary: int) -> np.ndarray:
    blocks, crcs = [], []
    for _ in range(GROUP.unpack(stream.read(GROUP.size))[0]):
        size, length, crc = BLOCK_HEAD.unpack(stream.read(BLOCK_HEAD.size))
        blocks.append((size, stream.read(length)))
        crcs.append(crc)
    ids = decode_ids(blocks, vocabulary)
    starts = np.cumsum([0, *(size for size, _ in blocks)])
    for start, end, crc in zip(starts, starts[1:], crcs):
        if _crc(ids[start:end]) != crc:
            raise ValueError("a block is damaged")
    return ids


def write_token_files(
    docs: DataFrame, folder: str, tokens: Column, vocabulary: int, id_col: str = "doc_id",
    encode: Callable[[pa.Array], Iterable[pa.ListArray]] | None = None,
) -> DataFrame:
    """Write the ids in ``tokens``, an array of ints below ``vocabulary``, in ascending order of ``id_col``.

    Returns the files written: ``(path, part, documents, tokens)``, to be read in the
    order of ``part``.  NULL arrays count as empty.  With ``encode``, ``tokens`` may be
    anything from which that function makes arrays of ids, in one or more parts.  Documents without an id come first;
    those of one id follow each other in no set order.  Files of tasks that were lost
    and run again stay behind under their own names and aren't listed.
    """
    # The documents are sorted before ``tokens`` is worked out, so that this is done once.
    ordered = docs.repartitionByRange(id_col).sortWithinPartitions(id_col)
    values = tokens if encode else F.coalesce(tokens, F.array().cast("array<int>"))
    rows = ordered.select(F.col(id_col).cast("long").alias("id"), values.alias("tokens"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId() << 32

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                numbers = iter(batch.column(0).to_pylist())
                for lists in encode(batch.column(1)) if encode else [batch.column(1)]:
                    ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                    yield from ((next(numbers), ids[a:b]) for a, b in zip(ends, ends[1:]))

        waiting = documents()
        document = next(waiting, None)
        while document:
            name = f"{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{root}/{name}") as out:
                writer = TokenFileWriter(out, vocabulary)
                while document and writer.tokens < FILE_IDS:
                    writer.add(*document)
                    document = next(waiting, None)
                writer.close()
            row = {"path": f"{folder.rstrip('/')}/{name}", "part": part, "documents": len(writer.documents), "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])
            part += 1

    return materialize(rows.mapInArrow(write, MANIFEST))


def read_token_files(files: DataFrame, tokens: bool = True) -> DataFrame:
    """All documents of the listed files: ``(id, start, n_tokens, ids_crc32, tokens)``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is taken of the
    ids as little-endian unsigned 32-bit integers.  Without ``tokens`` that column is NULL.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    schema = pa.schema([
        ("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("tokens", pa.list_(pa.int32())),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            system, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with system.open_input_file(name) as stream:
                for number, ids in read_documents(stream):
                    rows.append((number, start, len(ids), _crc(ids), ids if tokens else None))
                    start += len(ids)
                    held += len(ids) if tokens else 10
                    if held > GROUP_IDS // 4:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    spread = placed.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4), "path")
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long, tokens array<int>")
