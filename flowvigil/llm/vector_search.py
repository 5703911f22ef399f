"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: centred, turned by a learned rotation and cut at
zero.  A code is split into substrings, and each substring has an index from
its values to rows.  By the pigeonhole principle, a code within Hamming radius
r of the query differs from it by at most r/m bits in one of m substrings, so
probing the index near the query's substrings finds every such code.  What is
found is ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches

SAMPLE = 20_000
RECALL = 0.985
SUBSTRING = 16
ROTATIONS = 4
SHARD_ROWS = 16_384
QUERIES_PER_PASS = 20_000

_BITS = np.bitwise_count(np.arange(1 << SUBSTRING, dtype=np.uint32)).astype(np.uint8)


class BinaryCode(NamedTuple):
    """How to turn vectors into codes, and the radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Substrings of the codes: one row per vector, one 16-bit value per substring."""
        bits = (vectors - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint16)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotation(vectors: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """A rotation that brings the vectors close to the corners of a cube (iterative quantization)."""
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0]
    for _ in range(20):
        corners = np.where(vectors @ rotation > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(vectors.T @ corners)
        rotation = u @ v
    return rotation


def fit_code(vectors: np.ndarray, k: int, recall: float = RECALL) -> BinaryCode:
    """Learn the code on a sample, and the radius that holds ``recall`` of its true neighbours."""
    vectors = _unit(vectors)
    width = vectors.shape[1]
    padded = -(-width // SUBSTRING) * SUBSTRING
    centre = vectors.mean(axis=0)
    wide = np.pad(vectors - centre, ((0, 0), (0, padded - width)))
    rotation = np.hstack([_rotation(wide, padded, seed) for seed in range(ROTATIONS)])[:width]
    code = BinaryCode(centre, rotation, 0)
    codes = code.encode(vectors)
    asked = np.arange(0, len(vectors), max(1, len(vectors) // 500))
    near = vectors[asked] @ vectors.T
    near[np.arange(len(asked)), asked] = -2
    best = np.argsort(-near, axis=1)[:, :k]
    apart = np.bitwise_count(codes[asked][:, None] ^ codes[best]).sum(axis=2, dtype=int)
    radius = np.quantile(apart, recall, method="higher") if apart.size else codes.shape[1] * SUBSTRING
    return code._replace(radius=int(radius))


class _Shard:
    """An index of some vectors by every substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, code: BinaryCode):
        self.ids, self.vectors, self.code = ids, vectors, code
        self.units = _unit(vectors)
        self.codes = code.encode(self.units)
        self.tables = []
        for column in self.codes.T:
            order = np.argsort(column, kind="stable")
            values, first = np.unique(column[order], return_index=True)
            self.tables.append((values, np.append(first, len(order)), order))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes lie within ``radius`` of the query's code."""
        found = np.zeros(len(self.ids), bool)
        step, rest = divmod(radius, len(query))
        for k, (values, first, order) in enumerate(self.tables):
            reach = step if k <= rest else step - 1
            probed = np.flatnonzero(_BITS[values ^ query[k]] <= reach)
            if 2 * len(probed) >= len(values):
                found[:] = True
                break
            size = first[probed + 1] - first[probed]
            at = np.repeat(first[probed] - np.cumsum(size) + size, size) + np.arange(size.sum())
            found[order[at]] = True
        rows = np.flatnonzero(found)
        apart = np.bitwise_count(self.codes[rows] ^ query).sum(axis=1, dtype=np.int64)
        return rows[apart <= radius]

    def nearest(self, query_id: int, vector: np.ndarray, code: np.ndarray, k: int) -> list[tuple]:
        """The ``k`` rows with the largest cosine among the codes found, widened until there are k."""
        radius, most = self.code.radius, len(code) * SUBSTRING
        others = len(self.ids) - np.count_nonzero(self.ids == query_id)
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= min(k, others) or radius >= most:
                break
            radius = min(most, radius + len(code))
        rough = self.units[rows] @ (vector / np.abs(vector).max())
        if len(rows) > k:
            bound = np.partition(rough, -k)[-k]
            rows = rows[rough >= bound - 1e-9 * max(1, np.abs(bound))]
        found = self.vectors[rows]
        score = (found * vector).sum(axis=1) / (
            np.sqrt((found * found).sum(axis=1)) * np.sqrt((vector * vector).sum())
        )
        order = np.lexsort((self.ids[rows], -score))[:k]
        return [(query_id, int(self.ids[r]), float(s)) for r, s in zip(rows[order], score[order], strict=True)]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without vectors that have no direction.

    Null, empty and zero vectors and vectors with null or non-finite components go.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where("vec_id is not null and embedding is not null")
        .where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, sample: int = SAMPLE
) -> DataFrame:
    """The ``k`` nearest of all ``embeddings`` to each query, by cosine.

    Both tables hold ``vec_id, embedding``; a query never finds its own id.
    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller
    id.  All vectors must have the same length; see ``usable_vectors`` for those
    that take no part.  An empty table gives no rows.

    The code and its radius are learned on about ``sample`` vectors; every
    vector is indexed.  Queries go to the executors in blocks of bounded size.
    """
    spark = embeddings.sparkSession
    base, asked = usable_vectors(embeddings), usable_vectors(queries)
    total = base.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= F.lit(int((1 << 30) * min(1, sample / total)))
    drawn = sorted((r[0], r[1]) for r in base.where(draw).collect())
    if not drawn:
        drawn = [tuple(base.first())]
    code = fit_code(np.array([v for _, v in drawn]), k)
    shards = base.repartition(max(1, -(-total // SHARD_ROWS)), "vec_id")
    blocks = 1 + asked.count() // QUERIES_PER_PASS
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(
            (np.array([r[0] for r in part], np.int64), np.array([r[1] for r in part]), code)
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, vectors, code = shared.value
            if not len(ids):
                return
            codes = code.encode(_unit(vectors))
            for own, rows in _shards(batches):
                shard = _Shard(own, rows, code)
                out = [
                    row
                    for query in zip(ids.tolist(), vectors, codes, strict=True)
                    for row in shard.nearest(*query, k)
                ]
                if out:
                    columns = zip(*out, strict=True)
                    types = (pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        names=["query_id", "vec_id", "score"],
                    )

        rows = shards.transform(map_batches, search, "query_id long, vec_id long, score double")
        found = rows if found is None else found.unionByName(rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Gather batches into shards of bounded size."""
    ids, vectors, rows = [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids.append(batch.column(0).to_numpy())
        vectors.append(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1))
        rows += batch.num_rows
        if rows >= SHARD_ROWS:
            yield np.concatenate(ids), np.concatenate(vectors)
            ids, vectors, rows = [], [], 0
    if rows:
        yield np.concatenate(ids), np.concatenate(vectors)
