"""Encoding texts to byte-level BPE token ids, and back to bytes.

The tiktoken library does the merging, from a file of token ranks. A text is cut
where no match of the split pattern can cross: before a space that follows a
character other than white space. The pieces are encoded on their own, so a very
long text never meets the library at once, and the ids of short pieces, mostly
common words, are looked up again instead of being merged again.

Defined results: a null text counts as empty and has no ids. Ids always decode to
the exact UTF-8 bytes of the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.corpus import map_batches, read_texts, texts_of

#: Contractions, letters, numbers and other signs with a leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Longest piece that is remembered, and how many are before the memory is emptied.
_REMEMBERED_CHARS = 40
_REMEMBERED_PIECES = 500_000
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
#: White space as the split pattern knows it, in runs that are too long for the library's matching.
_LONG = 10_000
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG)


class _OpenEnd(Exception):
    """A piece is empty or ends in white space, so the text may not be cut after it."""


class _Pieces(dict):
    """The ids, as bytes, of pieces that follow a space."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise _OpenEnd
        ids = array("I", self.encode(" " + piece)).tobytes()
        if len(piece) <= _REMEMBERED_CHARS:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """A byte-level BPE vocabulary: ``ranks`` holds a base64 token and its id per line."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.table = table
        self.pieces = _Pieces(self.encoding.encode_ordinary)
        self.decimals = [str(i) for i in range(max(table.values()) + 1)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; the strings of special tokens are ordinary text."""
        if len(text) < _LONG or not _LONG_SPACE.search(text):
            return self._encode_part(text)
        parts, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The pattern takes a run as one match, but leaves its last character to a word that follows.
            end = run.end() - (run.end() < len(text))
            parts += [self._encode_part(text[start : run.start()]), self._one_match(text[run.start() : end])]
            start = end
        return np.concatenate([*parts, self._encode_part(text[start:])])

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """The same vocabulary, which takes every text as one match."""
        return tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=self.table, special_tokens={})

    def _one_match(self, match: str) -> np.ndarray:
        return np.array(self.whole.encode_ordinary(match), "<u4")

    def _encode_part(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        try:
            if rest and first and first[-1].isspace():
                raise _OpenEnd
            head = np.array(self.encoding.encode_ordinary(first), "<u4").tobytes()
            found = head + b"".join(map(self.pieces.__getitem__, rest))
        except _OpenEnd:
            parts = _SAFE_CUT.split(text)
            found = b"".join(np.array(ids, "<u4").tobytes() for ids in map(self.encoding.encode_ordinary, parts))
        return np.frombuffer(found, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())

    def decimal_text(self, ids: np.ndarray) -> str:
        """The ids in decimal, joined by commas."""
        return ",".join(map(self.decimals.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names. It is read once, on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, token_ids) for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [_vocabulary(shared.value).encode(t).astype(np.int32) for t in texts_of(batch)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, token_ids array<int>")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of the ids and of the bytes they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe, rows = _vocabulary(shared.value), []
        for text in texts_of(batch):
            ids = bpe.encode(text)
            digests = [hashlib.sha256(x).hexdigest() for x in (bpe.decimal_text(ids).encode(), bpe.decode(ids))]
            rows.append((len(ids), *digests))
        n, ids_digest, decoded = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_digest), pa.array(decoded)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    return round_trip(read_texts(spark, data_dir), read_ranks())


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, token_ids) of every row of ``docs``."""
    return encode_texts(docs, read_ranks())
