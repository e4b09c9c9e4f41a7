"""Exact nearest vectors by inner product, with columnar branch and bound.

Vectors are packed into blocks in vertical layout, one row per dimension. For each
query a block's scores are accumulated a few dimensions at a time. After each
step, what the remaining dimensions can still add is at most the product of the two
vectors' remaining norms; candidates that cannot reach the best scores found so far
are dropped, and the survivors are compacted.

Query blocks meet candidate blocks of fixed size, so memory per task does not depend on
the number of vectors. Each pair of blocks returns at most k rows per query.

Defined results: vectors that are null or hold null or non-finite components take no
part. Vectors of different lengths are compared over the dimensions both have.
Scores are exact as long as the product of two vectors' lengths stays below 2 ** 62. A query
is never its own neighbour: no row with the query's id is. Rows with the same id count as one
query, the smallest vector among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricseal.llm.corpus import read_table, stored

K = 5
SCALE = 256
QUERY_EVERY = 50
#: Rows of a block, and dimensions accumulated between two bounds.
BLOCK_ROWS = 4096
STEP = 16

_BLOCK = "block long, dims int, ids binary, columns binary"


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, x): every usable vector with components floor(scale * component)."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = lambda c: F.floor(c * scale).cast("long")
    return vectors.where(x.isNotNull() & finite & F.col("vec_id").isNotNull()).select("vec_id", F.transform(x, whole).alias("x"))


def _blocks(vectors: DataFrame, label: str) -> tuple[DataFrame, int]:
    """The vectors in blocks of about BLOCK_ROWS rows, numbered from 0, and the number of blocks."""
    count = -(-vectors.count() // BLOCK_ROWS) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        dims = max(map(len, rows["x"]))
        wide = np.zeros((len(rows), dims), "<i8")
        for i, x in enumerate(rows["x"]):
            wide[i, : len(x)] = x
        if np.abs(wide).max(initial=0) < 2**31:
            wide = wide.astype("<i4")
        data = [int(rows["block"].iloc[0]), dims, rows["vec_id"].to_numpy("<i8").tobytes(), np.ascontiguousarray(wide.T).tobytes()]
        return pd.DataFrame([data], columns=["block", "dims", "ids", "columns"])

    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "x"), F.lit(count)))
    return stored(numbered.groupBy("block").applyInPandas(pack, _BLOCK), label), count


def _unpacked(dims: int, ids: np.ndarray, columns: bytes) -> np.ndarray:
    """Components by dimension, of 4 or 8 bytes."""
    return np.frombuffer(columns, "<i4" if len(columns) == 4 * dims * len(ids) else "<i8").reshape(dims, len(ids))


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector before every step."""
    squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(squares[::-1].cumsum(axis=0)[::-1])


def best_of_block(query: np.ndarray, rest: np.ndarray, own_id: int, ids: np.ndarray, columns: np.ndarray, norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best candidates of a block; ties go to smaller ids."""
    alive = np.flatnonzero(ids != own_id)
    scores = np.zeros(len(alive), np.int64)
    for step, start in enumerate(range(0, len(columns), STEP)):
        if len(alive) > 4 * k and step:
            bound = rest[step] * norms[step][alive] * (1 + 1e-9) + 1
            # The k-th best guaranteed score: nothing that cannot reach it can be among the k best.
            floor = np.partition(scores - bound, len(alive) - k)[len(alive) - k]
            near = scores + bound >= floor
            alive, scores = alive[near], scores[near]
        part = columns[start : start + STEP]
        part = part[:, alive] if len(alive) < len(ids) else part
        scores = scores + query[start : start + STEP].astype(np.int64) @ part.astype(np.int64)
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][order], scores[order]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best candidates of every query, from quantized vectors."""
    query_blocks, n_queries = _blocks(queries.groupBy("vec_id").agg(F.min("x").alias("x")), "query-blocks")
    candidate_blocks, _ = _blocks(candidates, "candidate-blocks")
    dealt = candidate_blocks.withColumn("meets", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))).repartition("meets", "block")
    pairs = dealt.join(
        query_blocks.select(
            F.col("block").alias("meets"), F.col("dims").alias("q_dims"), F.col("ids").alias("q_ids"), F.col("columns").alias("q_columns")
        ),
        "meets",
    ).select("dims", "ids", "columns", "q_dims", "q_ids", "q_columns")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dims, ids, columns, q_dims, q_ids, q_columns = (c[i].as_py() for c in batch.columns)
                ids, q_ids = np.frombuffer(ids, "<i8"), np.frombuffer(q_ids, "<i8")
                shared = min(dims, q_dims)
                columns, q_columns = _unpacked(dims, ids, columns)[:shared], _unpacked(q_dims, q_ids, q_columns)[:shared]
                if not shared:
                    columns, q_columns = np.zeros((1, len(ids)), "<i4"), np.zeros((1, len(q_ids)), "<i4")
                norms, rests = _remaining(columns), _remaining(q_columns)
                found = [
                    best_of_block(np.ascontiguousarray(q_columns[:, q]), rests[:, q], own, ids, columns, norms, k)
                    for q, own in enumerate(q_ids.tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(q_ids, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best neighbours, among all vectors, of every vector whose id is divisible by 50."""
    vectors = quantized(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
