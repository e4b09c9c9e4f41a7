"""Token ids of a corpus in compact files, coded by a static range asymmetric numeral system.

Documents are tokenized in ascending id order. Each task's ids are written in
segments of whole documents. A segment has one frequency table, shared by its
blocks; every block is coded independently, and all blocks of a segment are coded
side by side, one step of each at a time. Each block has a checkpoint (where its
words start, and the coder's state there) and a CRC-32 of its ids, so that any
block can be decoded and checked alone or all of them in parallel.

Files are Parquet, one row per segment: (part, segment) orders the segments.

Defined results: a null text counts as empty and has only the end id. Rows with
the same doc_id follow each other, in the order of their texts. An empty table
gives no segments.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from metricseal.llm.corpus import read_texts, texts_of
from metricseal.sources.storage import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Ids after which a segment is closed; whole documents stay together.
SEGMENT_IDS = 2_000_000
#: Frequencies of a table add up to 2 ** PRECISION.
PRECISION = 20
#: Ids per block in segments of ordinary size; small segments have shorter blocks.
_BLOCKS = 2048
_LOW = np.uint64(1 << 31)
_REMEMBERED_WORDS = 250_000
_REMEMBERED_CORES = 500_000
#: ASCII marks, without the apostrophe, which can begin a contraction.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

_SEGMENTS = (
    "part int, segment int, doc_ids array<long>, lengths array<long>, block_ids int, symbols binary, frequencies binary,"
    " states binary, words_per_block binary, checksums binary, words binary"
)


def _without_marks(word: bytes) -> tuple[bytes, bytes]:
    """``word`` and the marks at its end, which the tokenizer splits from a letter or digit before them."""
    core = word.rstrip(_MARKS)
    if len(core) in (0, len(word)) or b"<|" in word or not core.decode().lower()[-1].isalpha() and not core[-1:].isdigit():
        return word, b""
    return core, word[len(core) :]


def _is_plain(word: bytes) -> bool:
    text = word.decode()
    return text.isalpha() and text.lower() == text and is_normalized("NFC", text)


class _WordIds:
    """Ids, as bytes, of words; new words are encoded together, without the marks at their ends."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        # For lower-case letters alone normalising changes nothing and white space is the only border.
        self.plain = Tokenizer.from_buffer(definition)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.words: dict[bytes, bytes] = {}
        self.cores: dict[bytes, bytes] = {b"": b""}

    def _learn(self, words: list[bytes]) -> None:
        parts = [_without_marks(w) for w in words]
        new = list({p for pair in parts for p in pair if p not in self.cores})
        plain, new = [c for c in new if _is_plain(c)], [c for c in new if not _is_plain(c)]
        for start in range(0, len(plain), 200):
            some = plain[start : start + 200]
            ids = np.array(self.plain.encode(b" ".join(some).decode(), add_special_tokens=False).ids, "<u4")
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            raw = ids.tobytes()
            for core, a, b in zip(some, [0, *ends], ends, strict=False):
                self.cores[core] = raw[a:b]
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            for core, found in zip(some, self.tokenizer.encode_batch_fast([c.decode() for c in some], add_special_tokens=False)):
                self.cores[core] = array("I", found.ids).tobytes()
        for word, (core, marks) in zip(words, parts):
            self.words[word] = self.cores[core] + self.cores[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """White space never reaches a token, so each word is encoded on its own; case makes no difference."""
        split = []
        for text in texts:
            raw = text.encode("utf-8", "replace")
            split.append((raw if b"<|" in raw else raw.lower()).split())
        if len(self.words) >= _REMEMBERED_WORDS:
            self.words.clear()
        if len(self.cores) >= _REMEMBERED_CORES:
            self.cores = {b"": b""}
        self._learn(list({w for words in split for w in words if w not in self.words}))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _word_ids(definition: bytes) -> _WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _WordIds(definition)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, frequencies) of the ids; every symbol gets at least 1 of 2 ** PRECISION."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << PRECISION:
        raise ValueError("a segment has more different ids than its frequency table can hold")
    counts = counts[symbols]
    frequencies = 1 + counts * ((1 << PRECISION) - len(symbols)) // counts.sum()
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return symbols.astype("<u4"), frequencies.astype("<u4")


def encode_blocks(ids: np.ndarray) -> dict:
    """Code one segment's ids (not empty); returns the parts that :func:`decode_blocks` needs."""
    symbols, frequencies = frequency_table(ids)
    steps = max(16, -(-len(ids) // _BLOCKS))
    blocks = -(-len(ids) // steps)
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    padded = np.full(blocks * steps, symbols[0], np.int64)
    padded[: len(ids)] = ids
    coded = np.ascontiguousarray(place[padded].reshape(blocks, steps).T)
    wide = frequencies.astype(np.uint64)
    starts = np.cumsum(wide) - wide
    limits = wide << np.uint64(63 - PRECISION)
    state = np.full(blocks, _LOW, np.uint64)
    words, used = np.zeros((steps, blocks), "<u4"), np.zeros((steps, blocks), bool)
    for step in range(steps - 1, -1, -1):
        symbol = coded[step]
        frequency = wide[symbol]
        full = state >= limits[symbol]
        words[step], used[step] = state.astype(np.uint32), full
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // frequency
        state = (quotient << np.uint64(PRECISION)) + (state - quotient * frequency) + starts[symbol]
    whole = padded.astype("<u4").reshape(blocks, steps)
    return {
        "block_ids": steps,
        "symbols": symbols.tobytes(),
        "frequencies": frequencies.tobytes(),
        "states": state.astype("<u8").tobytes(),
        "words_per_block": used.sum(axis=0).astype("<u4").tobytes(),
        "checksums": np.array([zlib.crc32(b) for b in whole], "<u4").tobytes(),
        "words": words.T[used.T].tobytes(),
    }


def decode_blocks(coded: dict) -> np.ndarray:
    """All ids of a segment's blocks, padding included. Raises if a block's checksum differs."""
    symbols = np.frombuffer(coded["symbols"], "<u4")
    frequencies = np.frombuffer(coded["frequencies"], "<u4").astype(np.uint64)
    starts = np.cumsum(frequencies) - frequencies
    owner = np.repeat(np.arange(len(symbols)), frequencies.astype(np.int64))
    state = np.frombuffer(coded["states"], "<u8").astype(np.uint64)
    counts = np.frombuffer(coded["words_per_block"], "<u4").astype(np.int64)
    words = np.append(np.frombuffer(coded["words"], "<u4"), np.uint32(0)).astype(np.uint64)
    at = np.cumsum(counts) - counts
    found = np.zeros((coded["block_ids"], len(state)), "<u4")
    mask = np.uint64((1 << PRECISION) - 1)
    for step in range(len(found)):
        low = state & mask
        symbol = owner[low.astype(np.int64)]
        found[step] = symbols[symbol]
        state = frequencies[symbol] * (state >> np.uint64(PRECISION)) + low - starts[symbol]
        empty = state < _LOW
        state = np.where(empty, (state << np.uint64(32)) | words[np.minimum(at, len(words) - 1)], state)
        at += empty
    blocks = np.ascontiguousarray(found.T)
    if not np.array_equal(np.array([zlib.crc32(b) for b in blocks], "<u4"), np.frombuffer(coded["checksums"], "<u4")):
        raise ValueError("a block of token ids does not match its checksum")
    return blocks.ravel()


def write_token_files(docs: DataFrame, tokenizer: bytes, path: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text) in id order and write the segments to ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, doc_ids, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts]}
            row |= encode_blocks(np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in batches:
            texts = texts_of(batch)
            for start in range(0, len(texts), 500):
                ids = batch.column(0).slice(start, 500).to_pylist()
                for doc_id, found in zip(ids, _word_ids(shared.value).encode(texts[start : start + 500])):
                    doc_ids.append(doc_id)
                    parts.append(found + end)
                    size += len(parts[-1]) // 4
                    if size >= SEGMENT_IDS:
                        yield closed()
                        segment, doc_ids, parts, size = segment + 1, [], [], 0
        if parts:
            yield closed()

    binary = ["symbols", "frequencies", "states", "words_per_block", "checksums", "words"]
    layout = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
         ("block_ids", pa.int32()), *[(name, pa.binary()) for name in binary]]
    )
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it. Only one total per segment is
    summed in order; the ids are decoded in parallel.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    totals = segments.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("ids"))
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", "segment", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    placed = segments.join(starts, ["part", "segment"]).select("first", *segments.columns[2:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_blocks(row)
                ends = np.cumsum(row["lengths"])
                for at in range(0, len(ends), 500):
                    own = ends[at : at + 500]
                    first = int(ends[at - 1]) if at else 0
                    bounds = np.concatenate([[first], own])
                    flat = pa.array(ids[first : own[-1]].view(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][at : at + 500], pa.int64()),
                            pa.array(row["first"] + bounds[:-1]),
                            pa.ListArray.from_arrays(pa.array((bounds - first).astype(np.int32)), flat),
                        ],
                        ["doc_id", "start", "token_ids"],
                    )

    return placed.mapInArrow(run, "doc_id long, start long, token_ids array<int>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        ids, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and return digests of what they hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        tokenizer = file.read()
    path = scratch_dir(spark, "token-files")
    write_token_files(read_texts(spark, data_dir), tokenizer, path)
    return read_token_files(spark, path).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
