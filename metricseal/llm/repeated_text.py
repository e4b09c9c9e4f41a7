"""Removal of long byte strings that occur earlier in the corpus, by prefix-free parsing.

Every string of ``LENGTH`` bytes is anchored at the ``GRAM``-byte gram inside it with the
smallest rolling hash, so equal strings have equal anchors wherever they stand. The
strings with one anchor in a row form a phrase. Phrases cut every text at places its
content decides, and repetitive text becomes many occurrences of few phrases:

* The dictionary of distinct phrases names the first document of each. In all later
  documents every string of the phrase is a repeat, and no string is looked at.
* Only where distinct phrases share an anchor, at the edges of copied passages, are
  their strings looked at, once per distinct phrase and not per occurrence. First come the
  cores: the bytes that ``STEP`` neighbouring strings have in common. Strings are compared one by
  one only under a core that another phrase has too, at the same distance from the anchor.
* Repeats inside one document are found when it is cleaned.

Documents are ordered by id, places within a document by position. All strings are judged
on the input. The first occurrence always stays.

Defined results: a null text counts as empty; texts under ``LENGTH`` bytes stay whole. Rows
with the same id do not count as earlier than each other. A null id comes before all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.corpus import hash_bitmap, in_bitmap, map_batches, read_texts, stored, texts_of

LENGTH = 100
GRAM = 32
#: Bytes parsed at a time; longer texts are parsed in pieces that share LENGTH - 1 bytes.
PIECE = 1 << 22
#: Neighbouring strings that are looked up together, by the bytes they share.
STEP = 12
#: Size of the bitmap, in bits (16 MB), that drops most anchors without a partner before they are shuffled.
FILTER_BITS = 1 << 27

_PLACE = np.uint64(PIECE * 2 - 1)
_BYTE_HASH = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NO_ID = -(2**63)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A rolling hash of every GRAM bytes, from hashes of half as many."""
    hashes, size, factor = _BYTE_HASH[data], 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        wider = hashes[:-size] * np.uint64(factor)
        wider += hashes[size:]
        hashes = wider
        size, factor = 2 * size, factor * factor % 2**64
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def phrases(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, its place, first start, last start + 1) of each phrase: the strings that begin there share the anchor."""
    found = []
    for offset in range(0, max(1, len(raw) - LENGTH + 1), PIECE):
        data = np.frombuffer(raw[offset : offset + PIECE + LENGTH - 1], np.uint8)
        if len(data) < LENGTH:
            break
        hashes = gram_hashes(data)
        # The place in the lower bits makes the first of equal grams the smallest.
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        size, span = 1, LENGTH - GRAM + 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[: size - span], least[span - size :])
        anchors = (least & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        places, ends = anchors[starts], np.append(starts[1:], len(anchors))
        found.append((hashes[places].view(np.int64), places + offset, starts + offset, ends + offset))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(part) for part in zip(*found))


def _phrase_digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = zip(starts.tolist(), (ends + LENGTH - 1).tolist())
    return np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in spans), np.uint64, len(starts)).view(np.int64)


def _strings(raw: bytes, start: int, end: int) -> Iterator[int]:
    """Signed 64-bit hashes of the strings that begin from ``start`` up to ``end``."""
    hashes = (xxhash.xxh3_64_intdigest(raw[i : i + LENGTH]) for i in range(start, end))
    return (h - (h >> 63 << 64) for h in hashes)


def repeated_spans(
    raw: bytes, shared: np.ndarray, known: set[int], edges: set[int], known_strings: set[int]
) -> list[tuple[int, int]]:
    """The maximal runs of bytes under strings that occur earlier.

    These are all strings of the ``known`` phrases, those of the phrases in ``edges`` that are among
    the ``known_strings``, and those that occur earlier in ``raw`` itself. The anchors of all these
    phrases are in the bitmap ``shared``, but for those that only ``raw`` has.
    """
    anchors, _, starts, ends = phrases(raw)
    if not len(anchors):
        return []
    order = np.argsort(anchors, kind="stable")
    same = anchors[order[1:]] == anchors[order[:-1]]
    again = np.zeros(len(anchors), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    looked_at = again | in_bitmap(shared, anchors.view(np.uint64)) if known or known_strings else again
    if not looked_at.any():
        return []
    again, starts, ends = again[looked_at], starts[looked_at], ends[looked_at]
    digests = _phrase_digests(raw, starts, ends) if known or known_strings else np.zeros(len(starts), np.int64)
    turns = np.zeros(len(raw) + 1, np.int64)
    seen: set[int] = set()
    for digest, start, end, inside in zip(digests.tolist(), starts.tolist(), ends.tolist(), again.tolist()):
        if digest in known:
            turns[start] += 1
            turns[end + LENGTH - 1] -= 1
        elif inside or digest in edges:
            for at, string in enumerate(_strings(raw, start, end), start):
                if string in seen or string in known_strings:
                    turns[at] += 1
                    turns[at + LENGTH] -= 1
                elif inside:
                    seen.add(string)
    covered = np.concatenate([[False], np.cumsum(turns[:-1]) > 0, [False]])
    bounds = np.flatnonzero(covered[1:] != covered[:-1])
    return list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))


def _shared_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap of the anchors that more than one document has, and of a few others."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [np.unique(phrases(text.encode("utf-8", "replace"))[0]) for text in texts_of(batch)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(own) & (FILTER_BITS - 1), pa.int32())], ["place"])

    places = map_batches(docs.select("text"), run, "place int")
    repeated = places.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return hash_bitmap(repeated.select(F.col("place").cast("long")), "place", FILTER_BITS)


def _shared_phrases(raw: bytes, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """(digest, anchor hash, its place, first start, last start + 1) of the phrases whose anchor is in the bitmap."""
    found = phrases(raw)
    found = [part[in_bitmap(shared, found[0].view(np.uint64))] for part in found]
    return _phrase_digests(raw, *found[2:]), *found


def _phrase_rows(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """(anchor, phrase, id): the different phrases of every document whose anchor may be in another one."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchors, digests, counts = [], [], []
        for text in texts_of(batch):
            digest, anchor, *_ = _shared_phrases(text.encode("utf-8", "replace"), shared.value)
            digest, first = np.unique(digest, return_index=True)
            digests.append(digest)
            anchors.append(anchor[first])
            counts.append(len(first))
        ids = np.repeat(batch.column(1).to_numpy(), counts)
        arrays = [pa.array(np.concatenate(anchors)), pa.array(np.concatenate(digests)), pa.array(ids)]
        return pa.RecordBatch.from_arrays(arrays, ["anchor", "phrase", "id"])

    return map_batches(docs.select("text", "id"), run, "anchor long, phrase long, id long")


def _edge_phrases(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """(phrase, id, anchor, middle, content): the ``open`` phrases of every document, ``middle`` being the anchor's place."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, id_, wanted in zip(texts_of(batch), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            raw, wanted = text.encode("utf-8", "replace"), set(wanted)
            digests, anchors, places, starts, ends = _shared_phrases(raw, shared.value)
            for i in np.flatnonzero(np.isin(digests, list(wanted))).tolist():
                digest, start = int(digests[i]), int(starts[i])
                if digest in wanted:
                    wanted.remove(digest)
                    rows.append((digest, id_, int(anchors[i]) >> 32, int(places[i]) - start, raw[start : ends[i] + LENGTH - 1]))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        arrays = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)]
        return pa.RecordBatch.from_arrays(arrays, ["phrase", "id", "anchor", "middle", "content"])

    return map_batches(docs.select("text", "id", "open"), run, "phrase long, id long, anchor int, middle int, content binary")


def _cores(edges: DataFrame) -> DataFrame:
    """(core, phrase, part): hashes of the bytes that all strings of a part share.

    Part p holds the strings whose anchor stands p * STEP to p * STEP + STEP - 1 bytes after their start.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for phrase, middle, content in zip(*(c.to_pylist() for c in batch.columns)):
            for part in range(max(0, middle - len(content) + LENGTH) // STEP, middle // STEP + 1):
                start = middle - part * STEP
                core = xxhash.xxh3_64_intdigest(content[start : start + LENGTH - STEP + 1], part)
                rows.append((core - (core >> 63 << 64), phrase, part))
        arrays = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32()))]
        return pa.RecordBatch.from_arrays(arrays, ["core", "phrase", "part"])

    return map_batches(edges.select("phrase", "middle", "content"), run, "core long, phrase long, part int")


def _string_rows(edges: DataFrame) -> DataFrame:
    """(anchor, string, id): the strings of the listed ``parts`` (one bit each) of every phrase.

    Half of the anchor's hash is kept; with the string's own it makes a key of 96 bits.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        strings, counts = [], []
        for middle, content, parts in zip(*(c.to_pylist() for c in batch.columns[2:])):
            before = len(strings)
            for part in range(middle // STEP + 1):
                if parts >> part & 1:
                    first, last = middle - part * STEP - STEP + 1, middle - part * STEP + 1
                    strings += _strings(content, max(0, first), min(last, len(content) - LENGTH + 1))
            counts.append(len(strings) - before)
        anchors, ids = (np.repeat(batch.column(i).to_numpy(), counts) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(strings, pa.int64()), pa.array(ids)], ["anchor", "string", "id"])

    return map_batches(edges.select("anchor", "id", "middle", "content", "parts"), run, "anchor int, string long, id long")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text); ``kept`` is binary."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs))
    found = stored(_phrase_rows(docs, shared), "shared-phrases")
    dictionary = stored(found.groupBy("anchor", "phrase").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")), "phrases")
    edges = dictionary.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    known = (
        found.join(dictionary.where("first_id < last_id").drop("last_id"), ["anchor", "phrase"])
        .where("id > first_id")
        .groupBy("id")
        .agg(F.collect_set("phrase").alias("known"))
    )
    known = stored(known, "known-phrases")
    open_ = dictionary.join(stored(edges, "edge-anchors"), "anchor").groupBy(F.col("first_id").alias("id")).agg(F.collect_set("phrase").alias("open"))
    # Stored first, so that Spark knows its size and moves the texts only if it is large.
    open_ = stored(open_, "open-phrases")
    edge_phrases = stored(_edge_phrases(docs.join(open_, "id"), shared), "edge-phrases")
    cores = stored(_cores(edge_phrases), "cores")
    met = cores.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    parts = cores.join(met, "core").groupBy("phrase").agg(F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
    strings = stored(_string_rows(edge_phrases.join(parts, "phrase")), "edge-strings")
    repeated = strings.groupBy("anchor", "string").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    known_strings = (
        strings.join(repeated.drop("last_id"), ["anchor", "string"])
        .where("id > first_id")
        .groupBy("id")
        .agg(F.collect_set("string").alias("strings"))
    )
    known_strings = stored(known_strings, "known-strings")
    joined = (
        docs.join(known, "id", "left")
        .join(open_, "id", "left")
        .join(known_strings, "id", "left")
        .select("doc_id", "text", "known", F.when(F.col("strings").isNotNull(), F.col("open")).alias("open"), "strings")
    )

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, *lists in zip(texts_of(batch), *(c.to_pylist() for c in batch.columns[2:])):
            raw = text.encode("utf-8", "replace")
            spans = repeated_spans(raw, shared.value, *(set(x or ()) for x in lists))
            bounds = [0, *(x for span in spans for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            out.append((len(raw), len(raw) - len(kept), len(spans), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
        return pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(joined, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and the digest of what stays, for every document."""
    return remove_repeated_text(read_texts(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
