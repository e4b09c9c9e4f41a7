"""Removal of lines that many documents share.

A line's key is the line without white space at its ends, with A-Z lower-cased.
Keys found in many documents are indexed in shards. Each shard holds a minimal
perfect hash over its keys, which numbers them without gaps, and under those
numbers an array of fingerprints and one of document counts. Documents probe
the arrays with the hashes of their lines; no line text is ever joined.

Hot lines do not gather in one task: the probes of a shard are dealt over as many
copies of its small arrays as there are probes to answer.

Defined results: a null or empty text is one empty line. Blank lines have an empty
key, which is shorter than any allowed ``min_chars`` and always stays. Rows that
repeat count as documents of their own; rows with the same id lose the same lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metricseal.llm.corpus import map_batches, read_texts, stored, texts_of

MIN_DOCUMENTS = 10
MIN_CHARS = 1
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Keys indexed by one shard, and probes answered by one task at a time.
KEYS_PER_SHARD = 20_000
PROBES_PER_TASK = 20_000

_INDEX = "shard long, level_sizes array<long>, taken binary, fingerprints binary, counts binary"


def line_keys(text: str, min_chars: int = MIN_CHARS) -> list[bytes]:
    """The 128-bit key hash of each line of ``text``; empty for lines with too short a key."""
    keys = (line.strip(WHITE_SPACE).lower() for line in text.encode("utf-8", "replace").split(b"\n"))
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else b"" for k in keys]


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key (two 64-bit halves) falls among the ``size`` slots of a level."""
    x = hashes[:, 0] ^ (hashes[:, 1] * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(level * 0x632BE59BD9B4E019 % 2**64)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(hashes: np.ndarray) -> tuple[list[int], np.ndarray]:
    """(sizes of the levels, taken slots) for distinct keys.

    Keys alone in their slot take it; the others move on to the next level. A key's
    number is the count of taken slots before its own.
    """
    sizes, taken = [], []
    while len(hashes):
        size = 2 * len(hashes) + 1
        slots = _slots(hashes, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        taken.append(alone)
        hashes = hashes[~alone[slots]]
    return sizes, np.concatenate(taken) if taken else np.zeros(0, bool)


def number_keys(hashes: np.ndarray, sizes: list[int], taken: np.ndarray) -> np.ndarray:
    """The number of each key; keys that were not indexed get -1 or another key's number."""
    numbers, ranks = np.full(len(hashes), -1), np.cumsum(taken) - 1
    open_, start = np.arange(len(hashes)), 0
    for level, size in enumerate(sizes):
        slots = start + _slots(hashes[open_], level, size)
        found = taken[slots]
        numbers[open_[found]] = ranks[slots[found]]
        open_, start = open_[~found], start + size
    return numbers


def _halves(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def _build_shard(keys: pd.DataFrame) -> pd.DataFrame:
    hashes = _halves(keys["key"])
    sizes, taken = build_perfect_hash(hashes)
    numbers = number_keys(hashes, sizes, taken)
    fingerprints, counts = np.zeros(len(keys), "<u8"), np.zeros(len(keys), "<i8")
    fingerprints[numbers], counts[numbers] = hashes[:, 1], keys["documents"]
    arrays = [np.packbits(taken).tobytes(), fingerprints.tobytes(), counts.tobytes()]
    return pd.DataFrame([[int(keys["shard"].iloc[0]), sizes, *arrays]], columns=["shard", "level_sizes", "taken", "fingerprints", "counts"])


def _probe_shard(probes: pd.DataFrame, index: pd.DataFrame, min_documents: int) -> pd.DataFrame:
    if probes.empty or index.empty:
        return pd.DataFrame({"doc_id": [], "key": []})
    shard = index.iloc[0]
    sizes = [int(s) for s in shard["level_sizes"]]
    taken = np.unpackbits(np.frombuffer(shard["taken"], np.uint8), count=sum(sizes)).astype(bool)
    hashes = _halves(probes["key"])
    numbers = number_keys(hashes, sizes, taken)
    fingerprints, counts = np.frombuffer(shard["fingerprints"], "<u8"), np.frombuffer(shard["counts"], "<i8")
    hit = (numbers >= 0) & (fingerprints[numbers] == hashes[:, 1]) & (counts[numbers] >= min_documents)
    return probes.loc[hit, ["doc_id", "key"]]


def common_lines_of_documents(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """(doc_id, common): for each document with such lines, the keys found in at least ``min_documents`` documents."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [set(line_keys(t, min_chars)) - {b""} for t in texts_of(batch)]
        rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        flat = pa.array([k for own in keys for k in own], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), flat], ["doc_id", "key"])

    probes = stored(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, key binary"), "line-keys")
    frequent = stored(
        probes.groupBy("key").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_documents),
        "common-line-keys",
    )
    shards = -(-frequent.count() // KEYS_PER_SHARD) or 1
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    index = stored(frequent.select("*", shard).groupBy("shard").applyInPandas(_build_shard, _INDEX), "line-index")
    # One row per shard: a shard that a hot line fills is copied for as many tasks as its probes need.
    copies = probes.groupBy(shard).agg(F.ceil(F.count(F.lit(1)) / PROBES_PER_TASK).cast("int").alias("copies"))
    copies = F.broadcast(stored(copies, "line-copies"))
    dealt = probes.select("*", shard).join(copies, "shard").withColumn("copy", F.pmod(F.hash("doc_id"), F.col("copies"))).drop("copies")
    copied = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    hits = (
        dealt.groupBy("shard", "copy")
        .cogroup(copied.groupBy("shard", "copy"))
        .applyInPandas(lambda p, i: _probe_shard(p, i, min_documents), "doc_id long, key binary")
    )
    return hits.groupBy("doc_id").agg(F.collect_set("key").alias("common"))


def remove_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(document, n_lines, n_dropped): each row of ``docs`` as a struct, its text without the common lines.

    ``docs`` needs doc_id and text; its other columns pass through untouched.
    """
    common = common_lines_of_documents(docs, min_documents, min_chars)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    joined = rows.join(common, F.col("document.doc_id").eqNullSafe(F.col("doc_id")), "left").select("document", "common")
    at = docs.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        document, texts, lines, dropped = batch.column(0), [], [], []
        for text, common in zip(document.field(at).to_pylist(), batch.column(1).to_pylist()):
            own = (text or "").split("\n")
            kept = own
            if common:
                drop = set(common)
                kept = [line for line, key in zip(own, line_keys(text or "", min_chars)) if key not in drop]
            texts.append("\n".join(kept))
            lines.append(len(own))
            dropped.append(len(own) - len(kept))
        fields = document.flatten()
        fields[at] = pa.array(texts, pa.string())
        names = [f.name for f in document.type]
        return pa.RecordBatch.from_arrays(
            [pa.StructArray.from_arrays(fields, names), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
            ["document", "n_lines", "n_dropped"],
        )

    schema = StructType([joined.schema["document"], StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return map_batches(joined, run, schema)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what stays, for every document."""
    return remove_common_lines(read_texts(spark, data_dir)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("document.text", 256).alias("kept_sha256")
    )


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows of ``docs`` with common lines removed from their texts, and n_chars to match."""
    cleaned = remove_common_lines(docs).select("document.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
