"""Scoring texts with a hidden Markov language model trained on the corpus.

Latent states emit words, and every word of the training documents has emission
probabilities of its own. Baum-Welch runs over all training documents, each taken whole.
Scoring uses the scaled forward recursion over whole documents, so a text's probability
is exact under the model. Every word counts once more than it occurs, spread evenly over
the states, and so do all unseen words together: with one state the model is the
smoothed word counts.

Training begins with a quarter of the corpus, in slices: the states are updated after each
slice, with rarer words emitted like their endings. They tend to last at first, so they come to
tell languages and kinds of text apart. Then one pass over all training documents adds up
how often each state starts a text, follows another and emits each word.

Documents are held in blocks with a list of their distinct rarer words, and only for scoring
are these lists joined with the words' counts. What every task gets is a table of at most
``FREQUENT`` words of at most ``MAX_BYTES`` bytes, whatever the size of the corpus.

Defined results: a null text counts as empty and holds only the end token. Rows that
repeat are scored each, and count each in training. Without training documents every
token is unknown and the scores follow the untrained states.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.corpus import fold_of, read_texts, shuffles_freed, stored, texts_of
from metricseal.sources.storage import delete_own, scratch_dir, store

FOLDS, HELD_OUT_FOLD = 7, 2
STATES = 4
#: Parts of the corpus, how many of them the states are first learned from, and how likely a state lasts at first.
SLICES = 32
FIRST_SLICES = 8
STAY = 0.9
#: Words whose emissions every task holds.
FREQUENT = 16_384
MAX_BYTES = 64
#: While the states are learned, rarer words with the same ending are emitted alike.
ENDINGS = 256
END = b""
#: A block of documents is closed when it holds so many tokens, or fewer where there would be no block for each slice.
_BLOCK_TOKENS = 2_000_000
_LEAST_TOKENS = 5_000
#: Bits that hold a state's share of a rarer word.
_SHARE_BITS = 60 // STATES


def tokens(text: str) -> list[bytes]:
    """Lower-cased words (A-Z only), separated by ASCII white space, and the end token."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def token_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch)
            for start in range(0, len(texts), 2_000):
                counts: Counter = Counter()
                for text in texts[start : start + 2_000]:
                    counts.update(tokens(text))
                words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Token counts of the training documents: totals and the frequent words."""

    tokens: int
    distinct: int
    words: list[bytes]
    counts: np.ndarray


def _ending(word: str) -> int:
    """A number for the last two characters."""
    return crc32(word[-2:].encode()) % ENDINGS


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
    frequent = counts.where(F.octet_length("word") <= MAX_BYTES).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return Vocabulary(sums.n or 0, sums.words, [r.word.encode() for r in frequent], np.array([r.n for r in frequent], float))


class _Block:
    """Documents as word numbers, end to end: ranks of frequent words, then places in the block's own word list."""

    def __init__(self, held_out: bool) -> None:
        self.held_out, self.ids, self.codes, self.tokens, self.rarer = held_out, [], [], 0, {}

    def add(self, doc_id: int | None, text: str, rank: dict[bytes, int]) -> None:
        words = tokens(text)
        codes = np.fromiter(map(rank.get, words, repeat(-1)), np.int64, len(words))
        own = np.flatnonzero(codes < 0)
        codes[own] = [len(rank) + self.rarer.setdefault(words[i], len(self.rarer)) for i in own]
        self.ids.append(doc_id)
        self.codes.append(codes.astype("<u4"))
        self.tokens += len(words)

    def record(self) -> pa.RecordBatch:
        lengths = np.array([len(c) for c in self.codes], "<i8")
        words = pa.array([list(self.rarer)], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
        columns = [pa.array([self.held_out]), pa.array([self.ids], pa.list_(pa.int64()))]
        columns += [pa.array([lengths.tobytes()]), pa.array([np.concatenate(self.codes).tobytes()]), words]
        return pa.RecordBatch.from_arrays(columns, ["held_out", "ids", "lengths", "codes", "words"])


def word_blocks(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All documents in blocks, training and held-out ones apart."""
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary.words)})
    full = min(_BLOCK_TOKENS, max(_LEAST_TOKENS, vocabulary.tokens // SLICES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {side: _Block(side) for side in (False, True)}
        for batch in batches:
            for doc_id, side, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch)):
                blocks[side].add(doc_id, text, shared.value)
                if blocks[side].tokens >= full:
                    yield blocks[side].record()
                    blocks[side] = _Block(side)
        yield from (b.record() for b in blocks.values() if b.ids)

    held_out = (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out")
    return (
        docs.select(F.col("doc_id").cast("long"), held_out, "text")
        .mapInArrow(run, "held_out boolean, ids array<long>, lengths binary, codes binary, words array<string>")
        .withColumn("block", F.monotonically_increasing_id())
        .withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(SLICES)).cast("int"))
    )


@dataclass
class MarkovModel:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def untrained(usual: np.ndarray, states: int = STATES, seed: int = 7) -> MarkovModel:
        """States that tend to last and emit words about as often as ``usual``."""
        emit = np.random.default_rng(seed).uniform(0.5, 1.5, (states, len(usual))) * usual
        move = np.full((states, states), (1 - STAY) / max(states - 1, 1))
        np.fill_diagonal(move, STAY)
        return MarkovModel(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences from longest to shortest: their order, where each starts, and how many are open at each step."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    open_ = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    return order, starts, open_


def log_likelihoods(model: MarkovModel, flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence; ``flat`` holds the classes of all, end to end."""
    order, starts, open_ = _side_by_side(lengths)
    emit = np.ascontiguousarray(model.emit.T)
    total = np.zeros(len(lengths))
    state = None
    for step, n in enumerate(open_):
        before = model.start if state is None else state[:n] @ model.move
        state = before * emit[flat[starts[:n] + step]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def expected_counts(model: MarkovModel, flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expected starts, transitions and emissions of the sequences, in one vector."""
    _, starts, open_ = _side_by_side(lengths)
    emit = np.ascontiguousarray(model.emit.T)
    states, classes = model.emit.shape
    forward, scales = np.empty((len(flat), states)), np.empty(len(flat))
    state = None
    for step, n in enumerate(open_):
        at = starts[:n] + step
        state = (model.start if state is None else state[:n] @ model.move) * emit[flat[at]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        forward[at], scales[at] = state, scale
    moves = np.zeros((states, states))
    backward = np.ones((len(lengths), states))
    posterior = forward
    for step in range(len(open_) - 2, -1, -1):
        n = open_[step + 1]
        after = starts[:n] + step + 1
        seen = backward[:n] * emit[flat[after]] / scales[after][:, None]
        moves += forward[after - 1].T @ seen
        # The state one step on is no longer needed in its forward form.
        posterior[after] *= backward[:n]
        backward[:n] = seen @ model.move.T
    posterior[starts] *= backward
    emits = [np.bincount(flat, weights=posterior[:, k], minlength=classes) for k in range(states)]
    return np.concatenate([posterior[starts].sum(axis=0), (moves * model.move).ravel(), *emits])


_BY_STATE = [f"state_{k}" for k in range(STATES)]
_COUNTS = ", ".join(["place int", "word string", *(f"{name} double" for name in _BY_STATE)])


def _with_rarer(blocks: DataFrame, counts: DataFrame, fn: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``fn`` to each block and the rows of ``counts`` (word, n, shares) for the words in its list, numbered by ``at``."""
    lists = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("at", "word"))
    # Stored, so that the files of this join are gone before the blocks are moved.
    known = stored(lists.join(counts, "word").select("of_block", "at", "n", "shares"), "words-of-blocks")
    return blocks.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(fn, schema)


def _contents(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(word numbers of all documents, their lengths)."""
    codes, lengths = (block[name][0].as_py() for name in ("codes", "lengths"))
    return np.frombuffer(codes, "<u4").astype(np.int64), np.frombuffer(lengths, "<i8")


def _rarer_counts(block: pa.Table, known: pa.Table) -> np.ndarray:
    """Expected counts by state of the words in the block's list; 0 for words that no training document has."""
    packed = known["shares"].to_numpy()
    shares = np.stack([packed >> (_SHARE_BITS * k) & (1 << _SHARE_BITS) - 1 for k in range(STATES)])
    counts = np.zeros((STATES, len(block["words"][0])))
    counts[:, known["at"].to_numpy()] = known["n"].to_numpy() * (shares / shares.sum(axis=0))
    return counts


def _block_counts(model: MarkovModel, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of a block by state: starts, then transitions (a row each); emissions; and the endings of its rarer words.

    A rarer word is emitted like its ending, whose emissions follow those of the frequent words.
    """
    frequent = model.emit.shape[1] - ENDINGS
    endings = np.array([_ending(w) for w in block["words"][0].as_py()], np.int64)
    here = MarkovModel(model.start, model.move, np.hstack([model.emit[:, :frequent], model.emit[:, frequent + endings]]))
    other, emits = np.split(expected_counts(here, *_contents(block)), [STATES + STATES * STATES])
    return other.reshape(-1, STATES), emits.reshape(STATES, -1), endings


def _rows(places: np.ndarray, words: pa.Array, by_state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), words, *map(pa.array, by_state)], ["place", "word", *_BY_STATE])


def _single_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield pa.Table.from_batches([batch.slice(row, 1)])


def learn_states(blocks: DataFrame, vocabulary: Vocabulary) -> MarkovModel:
    """Starts, transitions and emissions of frequent words and endings, learned from the first slices.

    The model is updated after each slice, so that later slices meet states that have
    already learned something. Every update weighs less than the last.
    """
    frequent = len(vocabulary.words)
    rarer = max(vocabulary.tokens - vocabulary.counts.sum(), 0)
    usual = np.r_[vocabulary.counts, np.full(ENDINGS, rarer / ENDINGS)] + 1
    usual /= usual.sum()
    model = MarkovModel.untrained(usual)
    seen = np.vstack([model.start / 100, model.move / STATES, model.emit.T / STATES])
    for update in range(1, FIRST_SLICES + 1):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(seen)
            for block in _single_blocks(batches):
                other, emits, endings = _block_counts(model, block)
                total[: STATES + 1] += other
                total[STATES + 1 :][:frequent] += emits[:, :frequent].T
                np.add.at(total[STATES + 1 + frequent :], endings, emits[:, frequent:].T)
            yield _rows(np.arange(len(total)), pa.nulls(len(total), pa.string()), total.T)

        sums = blocks.where(F.col("slice") == update - 1).mapInArrow(count, _COUNTS).groupBy("place").agg(*(F.sum(c).alias(c) for c in _BY_STATE))
        with shuffles_freed(blocks.sparkSession):
            new = np.stack([c.to_numpy() for c in sums.orderBy("place").select(*_BY_STATE).toArrow().columns], axis=1)
        tokens_seen = new[STATES + 1 :].sum() if len(new) else 0
        if tokens_seen:
            weight = (update + 1) ** -0.6
            seen = (1 - weight) * seen + weight * new / tokens_seen
        # A little is added everywhere, so that nothing becomes impossible.
        start, move, emit = np.split(seen, [1, STATES + 1])
        start, move, emit = start[0] + 1e-6, move + 1e-6, emit.T + usual * 1e-3
        model = MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))
    return model


def train(blocks: DataFrame, vocabulary: Vocabulary) -> tuple[MarkovModel, np.ndarray, DataFrame]:
    """Baum-Welch over all ``blocks``: the model of the frequent words, each state's total, and the rarer words' counts.

    The last are (word, n, shares): a word's occurrences, and each state's share of them in _SHARE_BITS bits.
    """
    frequent = len(vocabulary.words)
    states = learn_states(blocks, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((frequent + STATES + 1, STATES))
        for block in _single_blocks(batches):
            other, emits, _ = _block_counts(states, block)
            total += np.vstack([emits[:, :frequent].T, other])
            words = block["words"].combine_chunks().flatten().cast(pa.string())
            yield _rows(np.full(len(words), -1), words, emits[:, frequent:])
        yield _rows(np.arange(len(total)), pa.nulls(len(total), pa.string()), total.T)

    counted = blocks.mapInArrow(count, _COUNTS).groupBy("place", "word").agg(*(F.sum(c).alias(c) for c in _BY_STATE))
    n, states_n = sum(map(F.col, _BY_STATE)), [F.col(name) for name in _BY_STATE]
    whole = F.lit((1 << _SHARE_BITS) - 1)
    packed = sum(F.shiftleft(F.round(c / n * whole).cast("long"), _SHARE_BITS * k) for k, c in enumerate(states_n))
    held_only = [F.when(F.col("place") >= 0, c).alias(name) for c, name in zip(states_n, _BY_STATE)]
    is_rarer = F.col("place") < 0
    counts = stored(
        counted.select("place", "word", F.when(is_rarer, F.round(n).cast("long")).alias("n"), F.when(is_rarer, packed).alias("shares"), *held_only),
        "expected-counts",
    )
    rarer = counts.where("place < 0").select("word", "n", "shares")
    # Each state's share of what every word counts beyond its occurrences, unseen words included.
    totals = np.full(STATES, (vocabulary.distinct + 1) / STATES)
    held = counts.where("place >= 0").orderBy("place").select(*_BY_STATE).toArrow()
    if not held.num_rows:
        return MarkovModel(states.start, states.move, np.zeros((STATES, 0))), totals, rarer
    emits, start, move = np.split(np.stack([c.to_numpy() for c in held.columns], axis=1), [frequent, frequent + 1])
    parts = [F.shiftright("shares", _SHARE_BITS * k).bitwiseAND(whole) for k in range(STATES)]
    sums = rarer.agg(*(F.sum(F.col("n") * part / sum(parts)) for part in parts)).first()
    totals += emits.sum(axis=0) + np.array([n or 0.0 for n in sums])
    start, move = start[0] + 1e-2, move + 1e-2
    return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), ((emits + 1 / STATES) / totals).T), totals, rarer


def text_log_probabilities(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``base_score`` is the log10 probability by smoothed word counts alone, ``score`` that of the hidden Markov model.
    """
    training = docs.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    spark = docs.sparkSession
    counts_path = scratch_dir(spark, "token-counts")
    with shuffles_freed(spark):
        vocabulary = build_vocabulary(store(spark, token_counts(training), counts_path))
    delete_own(spark, counts_path)
    blocks = store(spark, word_blocks(docs, vocabulary), scratch_dir(spark, "word-blocks"), ["held_out", "slice"])
    model, totals, rarer = train(blocks.where("not held_out"), vocabulary)
    smoothed = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    frequent, train_tokens = vocabulary.counts, vocabulary.tokens

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        flat, lengths = _contents(block)
        counts = _rarer_counts(block, known)
        here = MarkovModel(model.start, model.move, np.hstack([model.emit, (counts + 1 / STATES) / totals[:, None]]))
        # A word's expected counts add up to its occurrences.
        occurs = np.concatenate([frequent, counts.sum(axis=0).round()])[flat]
        starts = np.cumsum(lengths) - lengths
        columns = {
            "doc_id": block["ids"].combine_chunks().flatten(),
            "held_out": np.full(len(lengths), block["held_out"][0].as_py()),
            "n_tokens": lengths,
            "n_known": np.add.reduceat((occurs > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": np.add.reduceat(np.log10(occurs + 1), starts) - lengths * smoothed,
            "score": log_likelihoods(here, flat, lengths),
        }
        return pa.table(columns)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_rarer(blocks, rarer, score, schema)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return text_log_probabilities(read_texts(spark, data_dir))
