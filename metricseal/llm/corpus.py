"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.sources.storage import scratch_dir, store

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id and the whole text of every document."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number: the CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return a scan of it.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    with shuffles_freed(spark):
        return store(spark, df, scratch_dir(spark, label))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query inside at the query's end, as nothing reads them later."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of an Arrow batch; a null text counts as empty."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)

    return df.mapInArrow(run, schema)


def hash_bitmap(hashes: DataFrame, column: str, n_bits: int) -> np.ndarray:
    """Which values of the hash ``column`` occur, by their lower bits, in a bitmap of ``n_bits`` (a power of 2).

    Spark sets the bits, 64 to a row, so the driver receives at most ``n_bits / 64`` rows
    whatever the size of the table. A filter by this bitmap keeps every value that occurs.
    """
    rows = (
        hashes.select(F.col(column).bitwiseAND(F.lit(n_bits - 1).cast("long")).alias("at"))
        .select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    with shuffles_freed(hashes.sparkSession):
        rows = rows.toArrow()
    bits = np.zeros(n_bits // 64, np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may be among those of the bitmap."""
    at = hashes & np.uint64(len(bits) * 64 - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
