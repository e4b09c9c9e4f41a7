"""The hidden Markov model against sums over all paths of states, and its gain over word counts. All texts are made up."""

import itertools

import numpy as np

from metricseal.llm import language_model as lm


def every_path(model, text):
    """(probability, path) of each way through the states."""
    for path in itertools.product(range(len(model.start)), repeat=len(text)):
        p = model.start[path[0]] * np.prod([model.emit[k, w] for k, w in zip(path, text)])
        yield p * np.prod([model.move[a, b] for a, b in zip(path, path[1:])]), path


def test_recursions_equal_sums_over_all_paths():
    draw = np.random.default_rng(3)
    model = lm.MarkovModel.untrained(np.full(5, 0.2), states=3)
    texts = [draw.integers(0, 5, n) for n in (1, 4, 6, 2, 1)]
    flat, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    scores = lm.log_likelihoods(model, flat, lengths)
    start, move, emit = np.split(lm.expected_counts(model, flat, lengths), [3, 12])
    want_start, want_move, want_emit = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for text, score in zip(texts, scores):
        paths = list(every_path(model, text))
        total = sum(p for p, _ in paths)
        assert np.isclose(score, np.log10(total))
        for p, path in paths:
            want_start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                want_move[a, b] += p / total
            for k, word in zip(path, text):
                want_emit[k, word] += p / total
    assert np.allclose(start, want_start) and np.allclose(move.reshape(3, 3), want_move) and np.allclose(emit.reshape(3, 5), want_emit)


def test_held_out_texts_of_two_kinds_gain_over_word_counts(spark):
    draw = np.random.default_rng(8)
    kinds = [[f"{letter}{i}" for i in range(200)] for letter in "ab"]
    rows = [(i, " ".join(draw.choice(kinds[i % 2], 40))) for i in range(1500)]
    out = lm.text_log_probabilities(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").toPandas()
    gain = (out.score.sum() - out.base_score.sum()) / out.n_tokens.sum()
    # Knowing which half of the words a text uses is worth log10(2) = 0.3 a word.
    assert gain > 0.2
