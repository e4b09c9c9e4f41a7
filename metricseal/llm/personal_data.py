"""Finding personal data in texts with patterns and a linear-chain conditional random field.

Four patterns find e-mail addresses, network addresses, payment cards and international
phone numbers. A conditional random field adds what they do not describe, such as
national phone numbers, tax numbers and bank accounts. It tags every word as the beginning
of such data, its inside, or outside, from the shape of the word (which signs, how many
digits) and the shapes of both neighbours. It is trained from a small labelled table, by
default the sentences of ``personal_examples``. Pattern spans always stay.

The best tags are found by the Viterbi recursion, in numpy, for all texts of a batch at once.
A word is certainly outside if no tags around it could make up for its score; only the
stretches between such words are decoded, side by side. The result is that of the full
recursion. Long texts are read in pieces, so a batch needs a few bytes a word.

Defined results: a null text counts as empty and holds no spans. Rows that repeat are
scanned each. Without labelled rows the patterns decide alone.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.corpus import map_batches, read_texts, texts_of
from metricseal.llm.personal_examples import EXAMPLES

KINDS = ["email", "ip", "card", "phone", "tagged"]
#: Most labelled rows that are used; training takes place on the driver.
MOST_EXAMPLES = 10_000
OUTSIDE, BEGIN, INSIDE = range(3)

# The patterns start and go on where plain leftmost matching would, but never read a long run twice.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

_WORD = re.compile(r"\S+")
_LETTERS, _DIGITS, _RUNS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), re.compile(r"9+|A+(?!a)")
_AROUND = "\"'`.,;:!?*#$%&<>|"
_PIECE_CHARS = 1 << 20


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _is_ip(match: str) -> bool:
    parts = [p.lstrip("0") for p in match.split(".")]
    return all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m.group())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NO_DIGIT.sub("", m.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def word_shape(word: str) -> tuple[str, str]:
    """(full, coarse) shape: letters by case in runs, digits as 9, all other signs as they are.

    The full shape counts up to six digits or capitals of a run, the coarse one only tells one digit from more.
    """
    core = _LETTERS.sub(lambda m: "a" if m[0].islower() else "A" * min(len(m[0]), 6) if m[0].isupper() else "Aa", word.strip(_AROUND)[:64])
    digits = _DIGITS.sub(lambda m: "9" * min(len(m[0]), 6), core)
    return digits, _RUNS.sub(lambda m: m[0][:2] if m[0][0] == "9" else "A", digits)


@dataclass
class ShapeTagger:
    """Tag scores of known shapes as own word, word before and word after, and of tag pairs.

    Shape 0 is the edge of a text, where the tag is always OUTSIDE; shape 1 is unknown.
    """

    shapes: dict[str, int]
    scores: np.ndarray
    pair: np.ndarray

    def words(self) -> WordShapes:
        return WordShapes(self.shapes)

    def emissions(self, shapes: np.ndarray, start: int, end: int) -> np.ndarray:
        """Tag scores of the words from ``start`` to ``end``, not counting the edges at both ends of ``shapes``."""
        own, before, after = self.scores
        return own[shapes[start:end]] + before[shapes[start - 1 : end - 1]] + after[shapes[start + 1 : end + 1]]


EDGE, UNKNOWN = 0, 1
_NEVER = -1e6


class WordShapes(dict):
    """The shape number of each word: of its full shape if known, else of its coarse one."""

    def __init__(self, shapes: dict[str, int]):
        super().__init__()
        self.shapes = shapes

    def __missing__(self, word: str) -> int:
        full, coarse = word_shape(word)
        shape = self.shapes.get(full) or self.shapes.get("~" + coarse, UNKNOWN)
        if len(self) >= 500_000:
            self.clear()
        if len(word) <= 40:
            self[word] = shape
        return shape


def marked(sentence: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of a sentence and the spans that its braces mark."""
    text, spans = "", []
    for i, part in enumerate(re.split(r"[{}]", sentence)):
        if i % 2:
            spans.append((len(text), len(text) + len(part)))
        text += part
    return text, spans


def example_table(spark: SparkSession, sentences: str = EXAMPLES) -> DataFrame:
    """(text, spans): the marked sentences as a labelled table; a span is [start, end)."""
    rows = [marked(line) for line in sentences.strip().splitlines()]
    return spark.createDataFrame(rows, "text string, spans array<struct<start: int, end: int>>")


def _tags(text: str, spans: Iterable[tuple[int, int]]) -> list[int]:
    tags = []
    starts = sorted(spans)
    for m in _WORD.finditer(text):
        inside = [s for s, e in starts if s < m.end() and e > m.start()]
        tags.append(OUTSIDE if not inside else BEGIN if m.start() <= inside[0] else INSIDE)
    return tags


def fit_tagger(texts: list[str], spans: list[list[tuple[int, int]]], steps: int = 300, decay: float = 0.02) -> ShapeTagger | None:
    """Maximise the conditional likelihood of the labelled tags, less a penalty on large weights."""
    rows = [(t.split(), _tags(t, s)) for t, s in zip(texts, spans)]
    rows = [(words, tags) for words, tags in rows if words]
    if not any(map(any, (tags for _, tags in rows))):
        return None
    # A full shape's score is its own weight plus that of its coarse shape, which unseen shapes fall back to.
    shapes: dict[str, int] = {"~edge": EDGE, "~unknown": UNKNOWN}
    coarse_of = [EDGE, UNKNOWN]
    for words, _ in rows:
        for full, coarse in map(word_shape, words):
            at = shapes.setdefault("~" + coarse, len(shapes))
            coarse_of += [at] * (len(shapes) - len(coarse_of))
            shapes.setdefault(full, len(shapes))
            coarse_of += [at] * (len(shapes) - len(coarse_of))
    coarse_of = np.array(coarse_of)
    length = max(len(words) for words, _ in rows) + 2
    ids = np.full((len(rows), length), EDGE)
    tags = np.zeros((len(rows), length), np.int64)
    for i, (words, own) in enumerate(rows):
        ids[i, 1 : len(words) + 1] = [shapes[word_shape(w)[0]] for w in words]
        tags[i, 1 : len(words) + 1] = own
    around = np.stack([ids, np.roll(ids, 1, axis=1), np.roll(ids, -1, axis=1)])
    outside_only = np.where((ids == EDGE)[..., None], [0, _NEVER, _NEVER], 0)

    n = len(shapes)
    weights, pair = np.zeros((2, 3, n, 3)), np.zeros((3, 3))
    means, squares = [np.zeros_like(weights), np.zeros_like(pair)], [np.zeros_like(weights), np.zeros_like(pair)]
    observed = np.eye(3)[tags]
    observed_pairs = np.zeros((3, 3))
    np.add.at(observed_pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    for step in range(1, steps + 1):
        scores = weights[0] + weights[1][:, coarse_of]
        emit = sum(scores[k][around[k]] for k in range(3)) + outside_only
        emit = np.exp(emit - emit.max(axis=-1, keepdims=True))
        move = np.exp(pair)
        forward, backward, expected = np.empty_like(emit), np.ones_like(emit), np.zeros((3, 3))
        for i in range(length):
            forward[:, i] = emit[:, i] * (forward[:, i - 1] @ move if i else 1)
            forward[:, i] /= forward[:, i].sum(axis=1, keepdims=True)
        for i in range(length - 2, -1, -1):
            seen = backward[:, i + 1] * emit[:, i + 1]
            joint = forward[:, i, :, None] * move * seen[:, None]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[:, i] = seen @ move.T
            backward[:, i] /= backward[:, i].sum(axis=1, keepdims=True)
        posterior = forward * backward
        error = observed - posterior / posterior.sum(axis=-1, keepdims=True)
        full = np.zeros((3, n, 3))
        for k in range(3):
            np.add.at(full[k], around[k], error)
        coarse = np.zeros_like(full)
        np.add.at(coarse, (slice(None), coarse_of), full)
        for part, gradient, mean, square in zip((weights, pair), (np.stack([full, coarse]), observed_pairs - expected), means, squares):
            gradient = gradient - decay * part
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            part += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    scores = weights[0] + weights[1][:, coarse_of]
    scores[0, EDGE] = [0, _NEVER, _NEVER]
    return ShapeTagger(shapes, scores, pair)


def train_tagger(labelled: DataFrame) -> ShapeTagger | None:
    """A tagger from ``labelled`` (text, spans), at most MOST_EXAMPLES rows; None if nothing is marked."""
    rows = labelled.select("text", "spans").limit(MOST_EXAMPLES).collect()
    return fit_tagger([r.text or "" for r in rows], [[tuple(s) for s in r.spans or []] for r in rows])


def _decode_side_by_side(emissions: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Best tags of equally long stretches (stretches x words x tags) between words tagged OUTSIDE."""
    n, length, _ = emissions.shape
    score = pair[OUTSIDE] + emissions[:, 0]
    came = np.zeros((length, n, 3), np.int8)
    for i in range(1, length):
        reached = score[:, :, None] + pair
        came[i] = reached.argmax(axis=1)
        score = reached.max(axis=1) + emissions[:, i]
    tags = np.empty((n, length), np.int8)
    tags[:, -1] = (score + pair[:, OUTSIDE]).argmax(axis=1)
    for i in range(length - 1, 0, -1):
        tags[:, i - 1] = came[i][np.arange(n), tags[:, i]]
    return tags


def best_tags(tagger: ShapeTagger, shapes: np.ndarray, at_once: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """(places, tags) of all words not tagged OUTSIDE; ``shapes`` starts and ends with an edge, and holds one between texts."""
    pair = tagger.pair
    # The most that tagging one word otherwise than OUTSIDE can add to the tag pairs around it.
    detour = pair[:, None, 1:] + pair.T[None, :, 1:] - pair[:, OUTSIDE][:, None, None] - pair[OUTSIDE][None, :, None]
    gain = detour.max(axis=(0, 1))
    open_words, scores = [], []
    for start in range(1, len(shapes) - 1, at_once):
        own = tagger.emissions(shapes, start, min(start + at_once, len(shapes) - 1))
        possible = np.flatnonzero((own[:, 1:] + gain >= own[:, :1]).any(axis=1))
        open_words.append(possible + start)
        scores.append(own[possible])
    places = np.concatenate(open_words) if open_words else np.zeros(0, np.int64)
    if not len(places):
        return places, np.zeros(0, np.int8)
    emissions = np.concatenate(scores)
    starts = np.flatnonzero(np.diff(places, prepend=-1) != 1)
    lengths = np.diff(starts, append=len(places))
    tags = np.zeros(len(places), np.int8)
    for length in np.unique(lengths):
        words = starts[lengths == length][:, None] + np.arange(length)
        tags[words] = _decode_side_by_side(emissions[words], pair)
    tagged = tags != OUTSIDE
    return places[tagged], tags[tagged]


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """(start, part) of a text, cut at white space into parts of about a million characters."""
    start = 0
    while len(text) - start > _PIECE_CHARS:
        gap = re.compile(r"\s").search(text, start + _PIECE_CHARS)
        if not gap:
            break
        yield start, text[start : gap.start()]
        start = gap.start()
    yield start, text[start:]


def tagged_spans(tagger: ShapeTagger, words: WordShapes, texts: list[str]) -> list[list[tuple[int, int]]]:
    """The spans that the tagger finds in each text, in order."""
    parts, owners, shapes, at = [], [], [np.array([EDGE], np.int32)], [1]
    for i, text in enumerate(texts):
        for start, part in _pieces(text):
            own = np.fromiter(map(words.__getitem__, part.split()), np.int32)
            shapes.append(own)
            parts.append((start, part))
            owners.append(i)
            at.append(at[-1] + len(own))
        shapes.append(np.array([EDGE], np.int32))
        at[-1] += 1
    places, tags = best_tags(tagger, np.concatenate(shapes))
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    previous, piece, offsets = -2, -1, []
    for place, tag in zip(places.tolist(), tags.tolist()):
        own_piece = bisect_right(at, place) - 1
        if own_piece != piece:
            piece, offsets = own_piece, [m.span() for m in _WORD.finditer(parts[own_piece][1])]
        start, end = offsets[place - at[piece]]
        word, base = parts[piece][1][start:end], parts[piece][0]
        first, last = base + start + len(word) - len(word.lstrip(_AROUND)), base + start + len(word.rstrip(_AROUND))
        spans = found[owners[piece]]
        if last > first:
            if tag == INSIDE and place == previous + 1 and spans:
                spans[-1] = (spans[-1][0], last)
            else:
                spans.append((first, last))
        previous = place
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _apart(text: str, spans: list[tuple[int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of ``spans`` that hold a digit, as all such data do, and touch none of the ``taken`` ones, which are in order."""
    ends = [end for _, _, end in taken]
    free = lambda a, b: all(start >= b for start, _, _ in taken[bisect_right(ends, a) :][:1])
    return [(a, 4, b) for a, b in spans if free(a, b) and _DIGITS.search(text, a, b)]


def find_personal_data(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_tagged) for every row of ``docs`` (doc_id, text).

    Spans read kind:start:end in characters, the end excluded, ordered by start and kind;
    ``base_sha256`` digests those of the patterns alone. ``labelled`` (text, spans) trains
    the tagger.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(train_tagger(example_table(spark) if labelled is None else labelled))
    memory: list[WordShapes] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, tagger = texts_of(batch), shared.value
        if tagger and not memory:
            memory.append(tagger.words())
        added = tagged_spans(tagger, memory[0], texts) if tagger else [[]] * len(texts)
        rows = []
        for text, more in zip(texts, added):
            base = pattern_spans(text)
            kinds = [kind for _, kind, _ in base]
            own = _apart(text, more, base)
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            rows.append((*map(kinds.count, range(4)), digest, _listed(sorted(base + own)), len(own)))
        types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(zip(*rows), types)]], _COLUMNS)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, _SCHEMA)


_SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_tagged long"
_COLUMNS = [part.split()[0] for part in _SCHEMA.split(", ")]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(read_texts(spark, data_dir))
