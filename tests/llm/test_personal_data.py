"""Personal data: patterns against plain regular expressions, tags against an exhaustive search, held-out accuracy.

All names, numbers and addresses are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np

from metricseal.llm import personal_data as pd

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    def right(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return [True, all(int(p) <= 255 for p in match.split(".") if kind == 1), 12 <= len(digits) <= 19 and doubled % 10 == 0, 9 <= len(digits) <= 15][kind]

    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PLAIN) for m in re.finditer(p, text) if right(kind, m.group()))


def test_patterns_match_like_plain_expressions():
    draw = random.Random(2)
    for signs in ("1234@.ab+- ()57", "0123456789 -", "a.@b", "+12(3) -x", "12.."):
        for _ in range(4000):
            text = "".join(draw.choice(signs) for _ in range(draw.randint(0, 40)))
            assert pd.pattern_spans(text) == plain_spans(text), text


def test_patterns_read_long_runs_once():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1" + " " * 2_000_000, "@" * 300_000):
        assert not [s for s in pd.pattern_spans(text) if s[1] != 1]


def taught():
    rows = [pd.marked(line) for line in pd.EXAMPLES.strip().splitlines()]
    return pd.fit_tagger([t for t, _ in rows], [s for _, s in rows])


def test_tags_are_the_best_of_all():
    tagger, draw = taught(), np.random.default_rng(4)
    for _ in range(60):
        shapes = np.array([0, *draw.integers(1, len(tagger.shapes), 7), 0])
        own = tagger.emissions(shapes, 1, 8)

        def total(tags):
            around = [0, *tags, 0]
            return sum(own[i, t] for i, t in enumerate(tags)) + sum(tagger.pair[a, b] for a, b in zip(around, around[1:]))

        places, tags = pd.best_tags(tagger, shapes, at_once=3)
        found = np.zeros(7, int)
        found[places - 1] = tags
        assert np.isclose(total(found.tolist()), max(map(total, itertools.product(range(3), repeat=7))))


HELD_OUT = """
leave word at {(917) 555-0138} for Ruth
Paul answers {(503) 555-0171}, even late
her old line {503-555-0122} is dead
Ben has {773.555.0190} now
{987-65-4325} was printed on the slip
they found {987-65-4327} in the bin
transfer to {GB94 BARC 1020 1530 0934 59} is done
bank details {DE02 1203 0000 0000 2020 51} as agreed
printer {00:00:5E:00:53:0C} is offline
numéro {01 99 00 56 78} pour Luc
the mill closed in 1973 for good
2 of 14 boats came back
pages 7-9 and 101-110
at 08:15 or 17:40 from gate 3
version 3.0.12 fixes it
on 2023-11-02 we moved
no 93810274651123 was taken off the list
prices rose by 12.5% to 1,340
THE SHOP IS SHUT TODAY
nothing to see here
"""


def test_held_out_sentences():
    rows = [pd.marked(line) for line in HELD_OUT.strip().splitlines()]
    tagger = taught()
    found = pd.tagged_spans(tagger, tagger.words(), [t for t, _ in rows])
    wanted = {(i, s) for i, (_, spans) in enumerate(rows) for s in spans}
    got = {(i, s) for i, spans in enumerate(found) for s in spans}
    assert len(wanted & got) >= 0.9 * len(wanted)
    assert len(got - wanted) <= 1


def test_documents(spark):
    long = "plain words and more " * 120_000 + "ring (312) 555-0188 now"
    texts = {1: None, 2: "", 3: "mail a.b@example.com or (312) 555-0188.", 4: long, 5: "no 5", 6: "ünï (206) 555-0143"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(5, "no 5", "y")]
    out = pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_email string")).collect()
    assert len(out) == len(rows)
    spans = {r.doc_id: r.spans for r in out}
    at = len(long) - 18
    assert spans == {1: "", 2: "", 3: "email:5:20,tagged:24:38", 4: f"tagged:{at}:{at + 14}", 5: "", 6: "tagged:4:18"}
    for r in out:
        base = ",".join(f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(texts[r.doc_id] or ""))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
