"""Nearest vectors by cosine, found with cross-polytope hashing.

A hash turns a unit vector by a fast pseudo-rotation (three rounds of random signs
and a Hadamard transform) and takes the nearest signed axes.  Every vector is filed
under its two nearest axes in each of several tables; a query probes the pairs of axes
nearest to it in each table.  A first look into a few buckets tells how near a query's
neighbours are at least.  From that closeness alone follows how many pairs must be probed
to meet them: the nearer they are, the fewer.  What shares a bucket is compared exactly,
in blocks, and only the best of each block leave it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.graph import materialize

TABLES = 10
RECALL = 0.9  # chance to meet a neighbour that is no nearer than those of the first look
FIRST_TABLES, FIRST_PROBES = 2, 24
CLOSENESS = np.arange(0, 1, 0.05)
ROUNDING = 1e-9  # between cosines of the same vectors in different blocks
BLOCK_ROWS = 4096
HASHED_TOGETHER = 1000
FOUND = "query long, vec_id long, score double"


def unit_vectors(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _padded(length: int) -> int:
    """Numbers in a turned vector."""
    return 1 << max(1, (length - 1).bit_length())


def _places(closeness: float, size: int, draws: int = 1000) -> np.ndarray:
    """In how many buckets a query looks before that of a vector with this cosine: drawn at random, sorted."""
    random = np.random.default_rng(size)
    query, other = random.normal(size=(2, draws, size))
    query /= np.linalg.norm(query, axis=1, keepdims=True)
    other -= (other * query).sum(axis=1, keepdims=True) * query
    other *= np.sqrt(1 - closeness**2) / np.linalg.norm(other, axis=1, keepdims=True)
    other += closeness * query
    axes = np.argsort(-np.abs(other), axis=1)[:, :2]
    reached = (np.take_along_axis(query, axes, 1) * np.sign(np.take_along_axis(other, axes, 1))).sum(axis=1)
    turned = np.sort(np.concatenate([-query, query], axis=1), axis=1)
    nearer = [(2 * size - np.searchsorted(row, at - row, "right")).sum() - (2 * row > at).sum() for row, at in zip(turned, reached)]
    return np.sort(np.array(nearer) // 2)


@lru_cache
def _probes_by_closeness(size: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs to probe for each of ``CLOSENESS``, and the places of vectors that have nothing to do with the query."""
    missed = (1 - RECALL) ** (1 / tables)  # in one table
    places = [_places(closeness, size) for closeness in CLOSENESS]
    return np.array([1 + found[int(len(found) * (1 - missed))] for found in places]), places[0]


def probes_for(closeness: np.ndarray, length: int, tables: int = TABLES) -> np.ndarray:
    """Pairs of axes to probe in each table to meet vectors of at least these cosines with a chance of ``RECALL``.

    0 where the buckets would hold as many vectors as there are, so that comparing all is less work.
    The hash turns vectors at random, so this holds for any vectors, however many there are.
    """
    needed, unrelated = _probes_by_closeness(_padded(length), tables)
    probes = np.ceil(np.interp(closeness, CLOSENESS, needed)).astype(np.int64)
    return np.where(np.searchsorted(unrelated, probes) * tables < len(unrelated), probes, 0)


def nearest_pairs(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each row the ``probes`` nearest pairs of signed axes after the table's rotation, nearest first."""
    size = _padded(vectors.shape[1])
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([size, table]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        turned *= row
        step = 1
        while step < size:
            pairs = turned.reshape(len(vectors), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), size)
            step *= 2
    turned = np.concatenate([-turned, turned], axis=1)
    likely = min(2 * size, 2 + int(2 * probes**0.5))  # the nearest pairs lie among the nearest axes
    axes = np.argsort(-turned, axis=1, kind="stable")[:, : 2 if probes == 1 else likely]
    near = np.take_along_axis(turned, axes, axis=1)
    one, other = np.triu_indices(axes.shape[1], 1)
    best = np.argsort(-(near[:, one] + near[:, other]), axis=1, kind="stable")[:, :probes]
    first, second = np.take_along_axis(axes, one[best], 1), np.take_along_axis(axes, other[best], 1)
    return np.minimum(first, second) * 2 * size + np.maximum(first, second)


def bucket_keys(vector: Column, tables: int, probes: Column) -> Column:
    """Keys of the buckets that a vector is filed under or, with more probes, looked up in; without tables, its length."""

    @F.arrow_udf("array<long>")
    def of(column: pa.Array, probes: pa.Array) -> pa.Array:
        lengths, wanted = np.diff(column.offsets.to_numpy()), probes.to_numpy()
        keys: list[np.ndarray | None] = [None] * len(column)
        for length in np.unique(lengths):
            alike = np.flatnonzero(lengths == length)
            alike = alike[np.argsort(wanted[alike], kind="stable")]
            for at in np.array_split(alike, -(-len(alike) // HASHED_TOGETHER)):
                vectors, most = unit_vectors(column.take(pa.array(at))), int(wanted[at[-1]])
                found = [(int(length) * tables + t << 36) + nearest_pairs(vectors, t, most) for t in range(tables)]
                for i, row in zip(at, np.stack(found, axis=1) if tables else np.full((len(at), 1, 1), length)):
                    keys[i] = row[:, : wanted[i]].ravel()
        return pa.array(keys, pa.list_(pa.int64()))

    return of(vector, probes)


def _probes(closeness: Column, vector: Column, tables: int) -> Column:
    """``probes_for`` as a column; 0 without a closeness."""

    @F.arrow_udf("int")
    def of(closeness: pa.Array, lengths: pa.Array) -> pa.Array:
        near, lengths = closeness.fill_null(-1).to_numpy(), lengths.to_numpy()
        probes = np.zeros(len(near), np.int32)
        for length in np.unique(lengths[near > 0]):
            at = np.flatnonzero((lengths == length) & (near > 0))
            probes[at] = probes_for(near[at], int(length), tables)
        return pa.array(probes)

    return of(closeness, F.size(vector))


def _search(queries: DataFrame, index: DataFrame, top: int, tables: int, bundles: int) -> DataFrame:
    """Best ``top`` ids of each block for each query, if they reach its ``least``: ``(query, vec_id, score)``, repeats possible.

    ``queries`` has ``(query, target, probes, least)``.
    """
    filed = index.select("ids", "vector", F.explode(bucket_keys(F.col("vector"), tables, F.lit(1))).alias("key"))
    asked = queries.select("query", "target", "least", F.explode(bucket_keys(F.col("target"), tables, F.col("probes"))).alias("key"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    # Both sides of a bucket are dealt into blocks of bounded size; every block meets every other.
    sizes = blocks(filed, "filed_blocks").join(blocks(asked, "asked_blocks"), "key")
    filed = filed.join(sizes, "key").select(
        "key", "ids", "vector",
        F.expr("pmod(xxhash64(ids), filed_blocks)").alias("filed_block"),
        F.explode(F.sequence(F.lit(0), F.col("asked_blocks") - 1)).alias("asked_block"),
    )
    asked = asked.join(sizes.select("key", *(F.col(c).alias(c) for c in ("filed_blocks", "asked_blocks"))), "key").select(
        "key", "query", "target", "least",
        F.explode(F.sequence(F.lit(0), F.col("filed_blocks") - 1)).alias("filed_block"),
        F.expr("pmod(xxhash64(query), asked_blocks)").alias("asked_block"),
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = [np.empty((3, 0))]
        if left.num_rows and right.num_rows:
            left, right = left.sort_by("key"), right.sort_by("key")
            ids = right["ids"].combine_chunks()
            first = ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]
            asked, filed, least = left["key"].to_numpy(), right["key"].to_numpy(), left["least"].to_numpy()
            targets, vectors = left["target"].combine_chunks(), right["vector"].combine_chunks()
            for key in np.intersect1d(asked, filed):
                a, b = (np.searchsorted(keys, [key, key + 1]) for keys in (asked, filed))
                rows = b[0] + np.argsort(first[b[0] : b[1]], kind="stable")
                near = unit_vectors(targets[a[0] : a[1]]) @ unit_vectors(vectors.take(pa.array(rows))).T
                best = np.argsort(-near, axis=1, kind="stable")[:, :top]
                score = np.take_along_axis(near, best, 1)
                asking, place = np.nonzero(score >= least[a[0] : a[1], None] - ROUNDING)
                pairs.append(np.stack([a[0] + asking, rows[best[asking, place]], score[asking, place]]))
        asking, found, score = np.concatenate(pairs, axis=1)
        if not len(score):
            return pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = ids.take(pa.array(found.astype(np.int64)))
        copies = np.diff(found.offsets.to_numpy())  # equal vectors are filed together
        asking = left["query"].to_numpy()[asking.astype(np.int64)]
        return pa.table({"query": np.repeat(asking, copies), "vec_id": found.flatten(), "score": np.repeat(np.clip(score, -1, 1), copies)})

    # Small buckets are compared in one call for many of them.
    bundle = F.pmod(F.xxhash64("key"), F.lit(bundles)).alias("bundle")
    by = ("bundle", "filed_block", "asked_block")
    return asked.select("*", bundle).groupBy(*by).cogroup(filed.select("*", bundle).groupBy(*by)).applyInArrow(compare, FOUND)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
    top: int = 5, tables: int = TABLES,
) -> DataFrame:
    """The ``top`` rows of largest cosine found for each row that ``is_query`` selects.

    Returns ``(query_id, rank, vec_id, score)``, ranked from 1, ties to the
    smaller id; a row is never its own neighbour.  Vectors that are NULL, zero or
    hold NULL or non-finite numbers take no part, and vectors of other lengths
    than a query's aren't compared with it.  Equal vectors are filed once with
    their ``top + 1`` smallest ids, which is all that any result can hold.  A query
    whose first buckets hold too few rows, or none near it, is compared with all rows.
    """
    usable = f"forall({vector_col}, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists({vector_col}, x -> x != 0)"
    rows = vectors.withColumn("__query", F.coalesce(is_query, F.lit(False))).where(usable).where(F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col("__query").alias("asks"))
    first = Window.partitionBy("vector").orderBy("id")
    index = materialize(
        rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= top + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )
    bundles = 1 + index.count() * tables // BLOCK_ROWS
    # Equal queries are searched once, under the smallest id of their vector.
    asking = materialize(rows.where("asks").select("id", "vector").distinct().join(index, "vector").select("id", F.col("ids")[0].alias("query")))
    queries = index.withColumn("query", F.col("ids")[0]).join(asking.select("query").distinct(), "query").select("query", F.col("vector").alias("target"))
    look = queries.select("*", F.lit(FIRST_PROBES).alias("probes"), F.lit(-2.0).alias("least"))
    first = _search(look, index, top + 1, FIRST_TABLES, bundles).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    first = materialize(first.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= top + 1))
    least = first.where(F.col("place") == top + 1).select("query", F.col("score").alias("least"))
    queries = queries.join(least, "query", "left").withColumn("probes", _probes(F.col("least"), F.col("target"), tables))
    queries = materialize(queries.fillna(-2.0, "least"))
    near = _search(queries.where("probes > 0"), index, top + 1, tables, bundles)
    rest = _search(queries.where("probes = 0").withColumn("probes", F.lit(1)), index, top + 1, 0, 1)
    found = first.drop("place").unionByName(near).unionByName(rest).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= top + 1).drop("place")
    own = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    ranked = asking.join(best, "query").where("id != vec_id").withColumn("rank", F.row_number().over(own))
    return ranked.where(F.col("rank") <= top).select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
