"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, units after a number, and capitalised names
become typed placeholders ("slots"), other words are lower-cased and stripped of
punctuation. A capitalised word that opens a sentence may be a name or an ordinary word,
so every text is read both ways, and a match in either reading counts. Windows of
template words are hashed, and the hashes of documents and benchmark items are joined.
Around each match the templates are compared word by word: a document holds an item when
``STRETCH`` or more consecutive template words agree, and either all slots hold the same
values, or most of the words are plain and every name is exchanged for the same other
name throughout. Numbers and units may change freely, as small numbers often coincide. A
copied question passes, and so does the same question with other parameters.

Of every ``STRETCH`` consecutive template words the window with the smallest hash is
joined, which is the same one wherever the words stand. Windows with fewer than ``PLAIN``
plain words, as in tables of numbers, would all look alike. They are chosen only where a
stretch has no other, and are joined by their values too. Before the join, documents drop
repeated windows, and those that no item has by a bitmap of fixed size over the benchmark's hashes.

Items shorter than ``STRETCH`` template words are joined as a whole, by one hash. With
fewer plain words than half of ``STRETCH`` their templates cannot be told from ordinary
phrases, so these are reported only where the values in the slots are the same too.

Defined results: null and empty texts match nothing. Chinese and Japanese characters
count as a word each; other scripts without spaces are compared by the pieces between
their spaces. Repeated rows of either table give the same result as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.corpus import hash_bitmap, in_bitmap, map_batches, read_table, read_texts, stored, texts_of

WINDOW = 8
STRETCH = 13
#: Words either side of a joined window that can belong to the same stretch.
_REACH = STRETCH - WINDOW
#: Plain words that every window has in a stretch of mostly plain words.
PLAIN = STRETCH // 2 + 1 - _REACH
#: Size of the bitmap, in bits: 2 MB, whatever the size of the benchmark.
FILTER_BITS = 1 << 24

#: Units of measure that stand after a number.
UNITS = frozenset(
    """mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs
    pound pounds oz ounce ounces ton tons tonnes ml l liter liters litre litres gallon gallons s sec second seconds min
    minute minutes h hr hour hours day days week weeks month months year years percent dollar dollars euro euros cent
    cents mph kph km/h m/s degree degrees celsius fahrenheit watt watts kw kwh volt volts hz mb gb tb""".split()
)
_NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*(%|[a-z]{1,3}/?[a-z]?)?$", re.IGNORECASE)
_NUMBER_STARTS = frozenset("0123456789$€£+-")
_EDGES = "\"'`.,;:!?()[]{}<>*#&%$|_-–—…“”‘’«»¿¡、。，．！？；：（）「」『』《》【】・"
#: Chinese characters and Japanese syllables, which are written without spaces.
_CHARACTER = re.compile("[\u3005-\u3007\u3041-\u3096\u30a1-\u30fa\u30fc\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_CAPITAL, _ENDS, _NUM, _UNIT = 1, 2, 4, 8
_NAME_SLOT, _NUMBER_SLOT, _UNIT_SLOT = 16, 32, 48
_MEMORY = 500_000


class _Words(dict):
    """The code of each word: a hash in the upper 60 bits, properties in the lower four; 0 for bare punctuation."""

    def __missing__(self, word: str) -> int:
        core = word.strip(_EDGES)
        code = 0
        if core:
            number = core[0] in _NUMBER_STARTS and bool(_NUMBER.match(core))
            plain = core.lower()
            code = xxhash.xxh64_intdigest(plain.encode("utf-8", "replace")) & ~15
            code |= _CAPITAL * (not number and core[0].isupper() and core[1:].islower())
            code |= _ENDS * (not word[-1].isalnum() and word.rstrip("\"')”’»")[-1:] in (".", "!", "?", ":"))
            code |= _NUM * number | _UNIT * (plain in UNITS)
        if len(self) >= _MEMORY:
            self.clear()
        if len(word) <= 40:
            self[word] = code
        return code


_WORDS = _Words()


def templates_of(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """(kinds, values) of the template words of ``text``, in each reading of its sentence starts.

    The kind is a word's hash or a slot's type; the value is a slot's content, 0 for words.
    Adjacent words of a name share one slot. The first reading takes capitalised words that
    open a sentence for ordinary words, the second for names.
    """
    if not text.isascii():
        text = _CHARACTER.sub(r" \g<0> ", text)
    codes = np.fromiter(map(_WORDS.__getitem__, text.split()), np.uint64)
    codes = codes[codes != 0]
    if not len(codes):
        return []
    before = np.concatenate([[np.uint64(_ENDS)], codes[:-1]])
    number = codes & _NUM != 0
    unit = (codes & _UNIT != 0) & (before & _NUM != 0)
    capital = (codes & _CAPITAL != 0) & ~unit
    opens = before & _ENDS != 0
    words = np.where(number, np.uint64(_NUMBER_SLOT), np.where(unit, np.uint64(_UNIT_SLOT), codes & ~np.uint64(15)))

    def reading(name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.where(number | unit | name, codes >> np.uint64(4), np.uint64(0))
        first = ~name | opens
        first[1:] |= ~name[:-1]
        return np.where(name, np.uint64(_NAME_SLOT), words)[first], np.add.reduceat(values, np.flatnonzero(first))

    inside = capital & ~opens
    return [reading(inside), reading(capital)] if (capital & opens).any() else [reading(inside)]


def window_hashes(kinds: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of every window of ``size`` template words."""
    n = len(kinds) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + kinds[i : i + n]
    return (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def short_item_hashes(kinds: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``size`` template words: the hash that joins it to a whole item, and one of its values.

    With few plain words the values are part of the first hash.
    """
    hashes, contents = window_hashes(kinds, size), window_hashes(values, size)
    if len(hashes):
        few = 2 * np.convolve(values == 0, np.ones(size, np.int64), "valid") < STRETCH
        hashes = ~np.where(few, hashes + contents * np.uint64(3), hashes)
    return hashes, contents


def stretch_hashes(kinds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash that joins each window, whether it has few plain words)."""
    hashes = window_hashes(kinds)
    few = np.convolve(values == 0, np.ones(WINDOW, np.int64), "valid") < PLAIN if len(hashes) else np.zeros(0, bool)
    if few.any():
        hashes = np.where(few, hashes + window_hashes(values) * np.uint64(3), hashes)
    return hashes, few


def chosen_windows(hashes: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Whether each window is the one to join in some stretch of ``STRETCH`` words."""
    chosen = np.zeros(len(hashes), bool)
    if len(hashes) > _REACH:
        groups = sliding_window_view(hashes >> np.uint64(1) | few.astype(np.uint64) << np.uint64(63), _REACH + 1)
        chosen[np.arange(len(groups)) + groups.argmin(axis=1)] = True
    return chosen


_WINDOWS = "id long, hash long, kinds array<long>, values array<long>"


def _picked(
    kinds: np.ndarray, values: np.ndarray, bits: np.ndarray | None, short: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, kinds, values) of the windows to join, a row for each with the template words around it."""
    hashes, few = stretch_hashes(kinds, values)
    known = np.ones(len(hashes), bool) if bits is None else in_bitmap(bits, hashes)
    at = np.flatnonzero(known & chosen_windows(hashes, few)) if known.any() else []
    if len(at):
        width = WINDOW + 2 * _REACH
        wide_kinds, wide_values = np.pad(kinds, _REACH), np.pad(values, _REACH)
        content = window_hashes(wide_kinds, width)[at] + window_hashes(wide_values, width)[at] * np.uint64(5)
        at = at[np.unique(content, return_index=True)[1]]
        around = at[:, None] + np.arange(width)
        yield hashes[at], wide_kinds[around], wide_values[around]
    for size in short:
        hashes, contents = short_item_hashes(kinds, values, size)
        at = np.arange(len(hashes)) if bits is None else np.flatnonzero(in_bitmap(bits, hashes))
        if len(at):
            at = at[np.unique(hashes[at] + contents[at] * np.uint64(5), return_index=True)[1]]
            around = at[:, None] + np.arange(size)
            yield hashes[at], kinds[around], values[around]


def _surroundings(ids: pa.Array, texts: list[str], bits: np.ndarray | None, short: list[int]) -> pa.RecordBatch:
    """The windows of each text that are joined, with the template words around them.

    For documents, ``bits`` leaves out windows that no item has, and ``short`` holds the
    lengths of the items that are joined as a whole. Both are empty for the items themselves.
    """
    rows, sizes, parts = [], [0], [(np.zeros(0, np.uint64),) * 3]
    for row, text in enumerate(texts):
        for kinds, values in templates_of(text):
            whole = [len(kinds)] if bits is None and len(kinds) < STRETCH else short
            for part in _picked(kinds, values, bits, whole):
                rows += [row] * len(part[0])
                sizes += [part[1].shape[1]] * len(part[0])
                parts.append(part)
    hashes, kinds, values = (pa.array(np.concatenate([p.ravel() for p in column]).view(np.int64)) for column in zip(*parts))
    offsets = pa.array(np.cumsum(sizes), pa.int32())
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(rows, pa.int64())), hashes, *(pa.ListArray.from_arrays(offsets, flat) for flat in (kinds, values))],
        ["id", "hash", "kinds", "values"],
    )


def _changes(kinds: np.ndarray, values: np.ndarray, item_values: np.ndarray) -> int | None:
    """How many values were exchanged for another in agreeing template words; None if they are no copy of the item's."""
    slots = item_values != 0
    pairs = set(zip(values[slots].tolist(), item_values[slots].tolist()))
    changed = sum(a != b for a, b in pairs)
    if not changed:
        return 0
    name = kinds == _NAME_SLOT
    names = set(zip(values[name].tolist(), item_values[name].tolist()))
    consistent = len(names) == len({b for _, b in names})
    # A capitalised word that stayed the same is as good as a plain word, be it a name or not.
    words = int((~slots | name & (values == item_values)).sum())
    return changed if consistent and 2 * words >= max(len(kinds), STRETCH) else None


def shared_stretch(kinds: np.ndarray, values: np.ndarray, item_kinds: np.ndarray, item_values: np.ndarray) -> tuple[int, int, bool]:
    """(template words in agreement around the joined window, slots with another value, accepted).

    Where the whole agreement is no copy, the longest part of it that is one counts.
    """
    same = (kinds == item_kinds) & (kinds != 0)
    left, right = 0, len(same)
    if right >= STRETCH:
        differs = np.flatnonzero(~same)
        left = int(differs[differs < _REACH].max(initial=-1)) + 1
        right = int(differs[differs >= _REACH].min(initial=right))
    elif not same.all():
        return 0, 0, False
    for length in range(right - left, min(STRETCH, len(same)) - 1, -1):
        for start in range(left, right - length + 1):
            part = slice(start, start + length)
            changed = _changes(kinds[part], values[part], item_values[part])
            if changed is not None:
                return length, changed, True
    return right - left, 0, False


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched_words, changed_slots): documents and the benchmark items they hold.

    ``docs`` needs (doc_id, text), ``benchmark`` (item_id, text). ``matched_words`` is the
    longest agreement seen around one window; ``changed_slots`` is 0 for plain copies.
    """
    as_windows = lambda df, key, bits, short: map_batches(
        df.select(F.col(key).cast("long").alias("id"), "text"),
        lambda batch: _surroundings(batch.column(0), texts_of(batch), bits, short),
        _WINDOWS,
    )
    items = stored(as_windows(benchmark, "item_id", None, []).distinct(), "benchmark-windows")
    bits = hash_bitmap(items, "hash", FILTER_BITS)
    short = [r.size for r in items.select(F.size("kinds").alias("size")).where(F.col("size") < STRETCH).distinct().collect()]
    found = stored(as_windows(docs, "doc_id", bits, short), "document-windows")
    pairs = found.join(
        items.select("hash", F.col("id").alias("item_id"), F.col("kinds").alias("item_kinds"), F.col("values").alias("item_values")),
        "hash",
    ).select("id", "item_id", "kinds", "values", "item_kinds", "item_values")

    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [c.to_pylist() for c in batch.columns[2:]]
        checked = [shared_stretch(*map(np.array, row)) for row in zip(*columns)]
        keep = pa.array([c[2] for c in checked], pa.bool_())
        words, changed = (pa.array([c[i] for c in checked], pa.int64()) for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), words, changed], ["doc_id", "item_id", "words", "changed"]
        ).filter(keep)

    return (
        map_batches(pairs, verify, "doc_id long, item_id long, words long, changed long")
        .groupBy("doc_id", "item_id")
        .agg(F.max("words").alias("matched_words"), F.max("changed").alias("changed_slots"))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return benchmark_matches(read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question; rows are judged by their text, whatever their ids."""
    key = F.xxhash64("text")
    held = benchmark_matches(docs.select(key.alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    # Stored, so that its size is known and a short list is broadcast instead of moving all texts.
    held = stored(held.select(F.col("doc_id").alias("text_key")).distinct(), "contaminated-texts")
    return docs.join(held, key == held.text_key, "left_anti")
