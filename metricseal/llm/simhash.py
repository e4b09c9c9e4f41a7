"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint holds the majority bits of the hashes of a text's word
shingles. Fingerprints within ``max_bits`` differing bits are linked, and linked
documents form groups. To find links, each fingerprint is cut into segments; two
fingerprints within the distance agree in one segment up to ``max_bits //
segments`` bits. So every fingerprint looks up the small Hamming ball around each
of its segments in a table of all segments, and whatever it meets is verified on
the complete fingerprints.

Equal fingerprints are merged before the search, so a group of a million copies
costs no more than a single document.

Defined results: a null text counts as empty; texts without words have fingerprint
zero and are linked like any other. Rows with the same id count as one document.
A null id never names a group: documents without any id around have a null group.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.components import connected_components
from metricseal.llm.corpus import map_batches, read_texts, stored, texts_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2
HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text takes.
_CHUNK = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: bit i is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space, and A-Z are lower-cased. A text of
    fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : start + _CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed 64-bit integer."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = pa.array([simhash(t, shingle_words) for t in texts_of(batch)], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, bits long")


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """(u, v): all pairs of different fingerprints (column ``bits``) within ``max_bits`` differing bits."""
    width = -(-64 // segments)
    radius = max_bits // segments
    ball = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
    cuts = [
        F.shiftrightunsigned("bits", i * width).bitwiseAND(F.lit((1 << width) - 1).cast("long")) for i in range(segments)
    ]
    cut = distinct_bits.select("bits", F.posexplode(F.array(*cuts)).alias("segment", "value"))
    table = cut.select(F.col("bits").alias("v"), "segment", "value")
    probes = cut.select(
        F.col("bits").alias("u"),
        "segment",
        F.explode(F.transform(F.array(*[F.lit(m).cast("long") for m in ball]), lambda m: m.bitwiseXOR(F.col("value")))).alias("value"),
    )
    close = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits
    return probes.join(table, ["segment", "value"]).where((F.col("u") < F.col("v")) & close).select("u", "v")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id among the documents reachable over links.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    rooted = stored(rooted, "rooted-fingerprints")
    firsts = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = stored(rooted.join(firsts, "root").select("bits", "component_id"), "fingerprint-components")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_texts(spark, data_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows are told apart by id and text, so rows that share an id are judged each. Of rows
    with equal id and text one stays. Null ids come after all others.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = docs.select(key.alias("row_key"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("row_key")).alias("place")).distinct()
    first = groups.join(ids, "row_key").groupBy("component_id").agg(F.min("place").alias("place"))
    kept = stored(first.select("place.row_key"), "kept-documents")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), key.alias("row_key"))
    return whole.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")
