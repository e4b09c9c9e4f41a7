"""Finding credentials in texts with patterns and a linear-chain conditional random field.

Three patterns find assignments (``password=...``), access keys and long hexadecimal
strings. A conditional random field then tags every word as the beginning of a secret,
its inside, or outside of one, from the word's shape, the shapes of its neighbours and
a property of the whole text; the best tags come from the Viterbi recursion over the
whole document. It adds secrets that no pattern describes, such as keys of services with
formats of their own. Pattern spans always stay.

It is trained on ``EXAMPLES`` made-up sentences (see ``credential_examples``) and on a bounded
sample of the corpus: up to ``SAMPLE`` different windows of words around pattern matches and
as many from anywhere in other documents, chosen by hash from all texts.

Defined results: a null text counts as empty and holds no spans. Rows that repeat are
scanned each. A corpus without any pattern match is tagged by what the examples teach.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.credential_examples import examples
from metricseal.llm.corpus import read_texts, stored, texts_of

#: Pattern, the group whose length counts, and its least length, by kind.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
KINDS = [*PATTERNS, "tagged"]
SAMPLE = 3_000
EXAMPLES = 2_000
#: Words either side of the middle of a training window.
REACH = 15
#: One in so many documents without a match offers a window.
OTHERS = 20

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES = 2048
_EDGE = SHAPES
_MAYBE = 1 << 12
_LENGTHS = (4, 8, 12, 16, 20, 32, 48)
_KEYWORD = re.compile(r"password|passwd|secret|token|api_?key")
_LONG_HEX = re.compile(r"[0-9a-f]{24}")
_LONG_PIECE = re.compile(r"[A-Za-z0-9+/]{16,}")
#: Places where small letters, capitals and digits follow each other.
_SWITCH = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]")
_HEX = re.compile(r"[0-9a-fA-F]+$")
_SYMBOL = re.compile(r"[/+_.@-]\w")
_WORD = re.compile(r"\S+")


def looks_random(word: str) -> bool:
    """Whether a long piece of ``word`` changes between letters, capitals and digits about as often as random characters."""
    return len(word) >= 16 and any(3 * len(_SWITCH.findall(piece)) >= len(piece) for piece in _LONG_PIECE.findall(word))


class _Shapes(dict):
    """A word's shape number, plus a flag if a pattern may match at the word."""

    def __missing__(self, word: str) -> int:
        lower, core = word.lower(), word.strip("\"'`.,;:!?()[]{}<>*#&%$|")
        keyword, plain = bool(_KEYWORD.search(lower)), core.isalpha()
        traits = (
            word != lower,
            core[1:] != core[1:].lower(),
            not plain and any(c in "0123456789" for c in core),
            looks_random(core),
            bool(_HEX.match(core)),
            "=" in word or ":" in word,
            keyword,
            not plain and bool(_SYMBOL.search(core)),
        )
        shape = bisect_right(_LENGTHS, len(core)) + sum(8 << i for i, t in enumerate(traits) if t)
        if keyword or "AKIA" in word or len(word) >= 24 and _LONG_HEX.search(word):
            shape |= _MAYBE
        if len(self) >= 500_000:
            self.clear()
        if len(word) <= 40:
            self[word] = shape
        return shape


_SHAPES = _Shapes()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match that is long enough, in order."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return sorted(found)


def word_shapes(text: str) -> tuple[np.ndarray, int, bool]:
    """(shape of each word, a number from 0 to 3 for how technical the text looks, whether a pattern may match)."""
    coded = np.fromiter(map(_SHAPES.__getitem__, text.split()), np.int64)
    shapes = coded & (_MAYBE - 1)
    technical = (shapes & (8 << 2 | 8 << 5 | 8 << 7) != 0).mean() if len(shapes) else 0
    return shapes, int(np.searchsorted([0.01, 0.05, 0.2], technical)), bool((coded & _MAYBE).any())


@dataclass
class TagModel:
    """Weights of the tags by own, previous and next shape (3 x shapes x tags), by text, and by tag pair."""

    shape: np.ndarray
    text: np.ndarray
    pair: np.ndarray

    def scores(self, shapes: np.ndarray, technical: np.ndarray | int) -> np.ndarray:
        """Tag scores of every word; ``shapes`` runs along its last axis."""
        edge = np.full((*shapes.shape[:-1], 1), _EDGE)
        before = np.concatenate([edge, shapes[..., :-1]], axis=-1)
        after = np.concatenate([shapes[..., 1:], edge], axis=-1)
        text = self.text[technical]
        return self.shape[0][shapes] + self.shape[1][before] + self.shape[2][after] + (text if text.ndim == 1 else text[:, None])


def fit_tags(shapes: np.ndarray, technical: np.ndarray, tags: np.ndarray, steps: int = 150, decay: float = 1e-5) -> TagModel:
    """Maximise the conditional likelihood of ``tags`` (windows x words) by gradient ascent."""
    n, length = shapes.shape
    model = TagModel(np.zeros((3, SHAPES + 1, 3)), np.zeros((4, 3)), np.zeros((3, 3)))
    parts = [model.shape, model.text, model.pair]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    observed = np.eye(3)[tags]
    pairs = np.zeros((3, 3))
    np.add.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    edge = np.full((n, 1), _EDGE)
    around = [shapes, np.hstack([edge, shapes[:, :-1]]), np.hstack([shapes[:, 1:], edge])]
    for step in range(1, steps + 1):
        emit = model.scores(shapes, technical)
        emit = np.exp(emit - emit.max(axis=-1, keepdims=True))
        move = np.exp(model.pair)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        for i in range(length):
            forward[:, i] = emit[:, i] * (forward[:, i - 1] @ move if i else 1)
            forward[:, i] /= forward[:, i].sum(axis=1, keepdims=True)
        expected = np.zeros((3, 3))
        for i in range(length - 2, -1, -1):
            seen = backward[:, i + 1] * emit[:, i + 1]
            joint = forward[:, i].T @ (seen / ((forward[:, i] @ move) * seen).sum(axis=1, keepdims=True))
            expected += joint * move
            backward[:, i] = seen @ move.T
            backward[:, i] /= backward[:, i].sum(axis=1, keepdims=True)
        posterior = forward * backward
        posterior /= posterior.sum(axis=-1, keepdims=True)
        error = observed - posterior
        by_shape = np.stack(
            [np.stack([np.bincount(a.ravel(), error[..., k].ravel(), SHAPES + 1) for k in range(3)], axis=1) for a in around]
        )
        by_text = np.stack([np.bincount(technical, error[..., k].sum(axis=1), 4) for k in range(3)], axis=1)
        for part, gradient, mean, square in zip(parts, (by_shape, by_text, pairs - expected), means, squares):
            gradient = gradient / n - decay * part
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            part += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def best_tags(model: TagModel, scores: np.ndarray) -> np.ndarray:
    """The most likely tags of one text's words, by the Viterbi recursion.

    The recursion runs only over stretches of words where a secret can gain more than the
    tag pairs around it cost at most. All other words are certain to be outside.
    """
    pair = model.pair
    slack = pair.max() - pair[OUTSIDE, OUTSIDE]
    total = np.concatenate([[0], np.cumsum(scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + slack)])
    # The most that any run of tagged words through each word can gain.
    most = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
    open_words = np.concatenate([[False], most + slack > -1e-6, [False]])
    bounds = np.flatnonzero(open_words[1:] != open_words[:-1]).reshape(-1, 2)
    tags = np.zeros(len(scores), np.int8)
    for start, end in bounds.tolist():
        stretch = scores[start:end].copy()
        if start:
            stretch[0] += pair[OUTSIDE]
        if end < len(scores):
            stretch[-1] += pair[:, OUTSIDE]
        tags[start:end] = _best_path(pair, stretch)
    return tags


def _best_path(pair: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The tags with the highest sum of ``scores`` and ``pair`` scores; equal sums take the smaller tag."""
    came = np.zeros(scores.shape, np.int8)
    reached = scores[0]
    for i in range(1, len(scores)):
        ways = reached[:, None] + pair
        came[i] = ways.argmax(axis=0)
        reached = ways.max(axis=0) + scores[i]
    tags = np.zeros(len(scores), np.int8)
    tags[-1] = reached.argmax()
    for i in range(len(scores) - 1, 0, -1):
        tags[i - 1] = came[i, tags[i]]
    return tags


def tagged_spans(text: str, tags: np.ndarray, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of tagged words that touch none of the ``taken`` ones."""
    if not tags.any():
        return []
    found: list[list[int]] = []
    for match, tag in zip(_WORD.finditer(text), tags):
        if tag == INSIDE and found and found[-1][2]:
            found[-1][1] = match.end()
        elif tag != OUTSIDE:
            found.append([match.start(), match.end(), 1])
        if tag == OUTSIDE and found:
            found[-1][2] = 0
    return [(a, 3, b) for a, b, _ in found if all(end <= a or start >= b for start, _, end in taken)]


def _training_window(text: str) -> tuple[bool, int, list[int], list[int]] | None:
    """(has a match, technical, shapes, tags) of one window of words, or None if the text offers none."""
    shapes, technical, maybe = word_shapes(text)
    spans = pattern_spans(text) if maybe else []
    pick = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    if not len(shapes) or not spans and pick % OTHERS:
        return None
    tags = np.zeros(len(shapes), np.int64)
    middle = pick // OTHERS % len(shapes)
    if spans:
        words = [m.span() for m in _WORD.finditer(text)]
        starts, ends = np.array(words).T
        for start, _, end in sorted(spans, reverse=True):
            inside = np.flatnonzero((starts < end) & (ends > start))
            tags[inside], tags[inside[0]] = INSIDE, BEGIN
        begins = np.flatnonzero(tags == BEGIN)
        middle = begins[pick % len(begins)]
    pad = lambda a, fill: np.concatenate([np.full(REACH, fill), a, np.full(REACH, fill)])[middle : middle + 2 * REACH + 1].tolist()
    return bool(spans), technical, pad(shapes, _EDGE), pad(tags, OUTSIDE)


def _example_windows() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shapes, technical, tags) of the made-up examples, spread over all kinds of text."""
    rows = list(examples(EXAMPLES, REACH))
    shapes = np.array([[_SHAPES[word] & (_MAYBE - 1) for word in words] for words, _ in rows])
    tags = np.array([[BEGIN if at == i else OUTSIDE for i in range(len(words))] for words, at in rows])
    return shapes, np.arange(len(rows)) // 2 % 4, tags


def train_tagger(docs: DataFrame) -> TagModel:
    """A model trained on the examples and on windows from all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [w for w in map(_training_window, texts_of(batch)) if w]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.bool_(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                    ["found", "technical", "shapes", "tags"],
                )

    schema = "found boolean, technical int, shapes array<int>, tags array<int>"
    windows = stored(docs.select("text").mapInArrow(run, schema), "secret-windows")
    some = [
        windows.where(F.col("found") == found).distinct().orderBy(F.xxhash64("shapes", "tags"), "technical").limit(SAMPLE).toArrow()
        for found in (True, False)
    ]
    table = pa.concat_tables(some)
    made_up = dict(zip(("shapes", "technical", "tags"), _example_windows()))
    joined = lambda name: np.concatenate([made_up[name], np.array(table[name].to_pylist(), np.int64).reshape(-1, *made_up[name].shape[1:])])
    return fit_tags(joined("shapes"), joined("technical"), joined("tags"))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_tagged) for every row of ``docs`` (doc_id, text).

    Spans read kind:start:end in characters, the end excluded, ordered by start and kind;
    ``base_sha256`` digests those of the patterns alone.
    """
    model = train_tagger(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(text: str) -> tuple:
        shapes, technical, maybe = word_shapes(text)
        base = pattern_spans(text) if maybe else []
        added = []
        if len(shapes):
            added = tagged_spans(text, best_tags(shared.value, shared.value.scores(shapes, technical)), base)
        kinds = [kind for _, kind, _ in base]
        digest = hashlib.sha256(_listed(base).encode()).hexdigest()
        return kinds.count(0), kinds.count(1), kinds.count(2), digest, _listed(sorted(base + added)), len(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged"]
        for batch in batches:
            if batch.num_rows:
                columns = zip(*map(scan, texts_of(batch)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_tagged long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read_texts(spark, data_dir))
