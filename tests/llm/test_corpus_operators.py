"""Corpus operators against plain versions of the same rules, on small made-up rows.

The rows hold nulls, empty and long texts, repeats and extra columns. Credentials in
them are invented for the tests.
"""

import hashlib
import math
import os
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from metricseal.llm import (
    byte_bpe,
    common_lines,
    components,
    credentials,
    language_model,
    quality,
    repeated_text,
    simhash,
    templates,
    token_files,
    top_k,
)

SCHEMA = "doc_id long, text string"
WORDS = "river stone glass paper orange window candle garden silver morning letter bridge".split()


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def texts():
    base = {i: prose(i, 60) for i in range(20)}
    base |= {20: base[0], 21: base[1] + " end", 22: None, 23: "", 24: " \n\t", 25: prose(25, 20_000), 26: "x", 27: "a" * 400}
    base |= {28: base[2] + "\n" + base[3], 29: "é" * 80 + base[4], 30: "two  spaces \n next\n"}
    # Copies of one text that differ in a few letters, so that passages end in the middle of words.
    base |= {31 + i: base[5][: 40 * i] + "#" + base[5][40 * i + 1 :] for i in range(8)}
    return base


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), SCHEMA).repartition(3)


def digest(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_repeated_text(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated_text(docs).collect()} == want


def test_common_lines(spark):
    rows = [(i, f" Shared LINE\t\nown {i}\n\nshared line") for i in range(10)] + [(10, None), (11, ""), (12, "rare\nshared")]
    table = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, n_lines int, common string")
    got = {r.document.doc_id: r for r in common_lines.remove_common_lines(table).collect()}
    assert all(got[i].document.text == f"own {i}\n" and got[i].n_dropped == 2 and got[i].document.n_lines == i for i in range(10))
    assert [got[i].document.text for i in (10, 11, 12)] == ["", "", "rare\nshared"]
    assert common_lines.remove_common_lines(table.limit(0)).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, (5_000, 2)).astype(np.uint64)
    sizes, taken = common_lines.build_perfect_hash(keys)
    assert sorted(common_lines.number_keys(keys, sizes, taken)) == list(range(5_000))


def test_credentials(spark, texts):
    rows = [(i, f"{prose(i, 20)} password=abc{i:05d}def9 {prose(i + 1, 20)}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "token: abc"), (103, "AKIA" + "Q7" * 8 + ' secret = "0f' + "1e" * 12 + '"')]
    got = {r.doc_id: r for r in credentials.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].n_assign == 1 for i in range(60))
    assert [got[i].spans for i in (100, 101, 102)] == ["", "", ""]
    assert (got[103].n_assign, got[103].n_access, got[103].n_hex) == (1, 1, 1)


def test_best_tags_match_every_path():
    draw = np.random.default_rng(2)
    for _ in range(50):
        model = credentials.TagModel(np.zeros((3, 1, 3)), np.zeros((4, 3)), draw.normal(size=(3, 3)))
        scores = draw.normal(size=(5, 3))
        paths = np.stack(np.meshgrid(*[range(3)] * 5), -1).reshape(-1, 5)
        total = lambda p: scores[np.arange(5), p].sum() + model.pair[p[:-1], p[1:]].sum()
        assert total(credentials.best_tags(model, scores)) == pytest.approx(max(map(total, paths)))


def test_best_tags_of_long_texts_match_one_recursion():
    draw = np.random.default_rng(6)
    for _ in range(20):
        model = credentials.TagModel(np.zeros((3, 1, 3)), np.zeros((4, 3)), draw.normal(size=(3, 3)))
        scores = draw.normal(size=(300, 3)) + np.array([4, 0, 0]) * (draw.random((300, 1)) < 0.9)
        assert (credentials.best_tags(model, scores) == credentials._best_path(model.pair, scores)).all()


def test_credentials_of_formats_without_a_pattern(spark):
    """Made-up keys in formats that neither the patterns nor the training examples hold."""
    draw = random.Random(7)
    drawn = lambda n, characters=string.ascii_letters + string.digits: "".join(draw.choices(characters, k=n))
    forms = [
        lambda: "ghp_" + drawn(36),
        lambda: "sk_live_" + drawn(24),
        lambda: f"xoxb-{drawn(12, string.digits)}-{drawn(24)}",
        lambda: "AIza" + drawn(35),
        lambda: f"eyJ{drawn(30)}.eyJ{drawn(50)}.{drawn(43)}",
    ]
    rows, want = [], {}
    for i in range(200):
        before, key = prose(i, 5 + i), forms[i % 5]()
        rows.append((i, f"{before} {key} {prose(i + 1, 50)}"))
        want[i] = f"tagged:{len(before) + 1}:{len(before) + 1 + len(key)}"
    harmless = "See https://example.com/news/2024-05-01?id=1234 or write to a.smith42@mail3.example.org about report_final_v2.pdf"
    rows += [(1_000 + i, f"{prose(i, 30)} {harmless} {prose(i, 30)} getUserNameById(7) +44-20-555-0100") for i in range(100)]
    got = {r.doc_id: r.spans for r in credentials.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(got[i] == span for i, span in want.items()) >= 180
    assert not any(got[i] for i in got if i >= 1_000)


def test_quality_on_held_out_documents(spark):
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).upper().replace(" ", "!! ")) for i in range(300)] + [(900, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    got = quality.quality_scores(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len(got) == 301 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.held_out and r.doc_id < 300)


def test_near_duplicates(docs, texts):
    prints = {i: simhash.simhash(t or "") & (2**64 - 1) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "u long, v long")
    got = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.normal(size=40).tolist()) for i in range(300)] + [(300, None), (301, [float("nan")] * 40), (302, [None] * 40)]
    vectors.append((303, vectors[0][1]))
    ready = top_k.quantized(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i not in (300, 301, 302)}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(usable[q] @ x), i) for i, x in usable.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.nearest(ready.where("vec_id % 50 = 0 and vec_id < 300"), ready).collect()} == want


def test_language_model_base_scores(docs, texts):
    tokens = {i: (t or "").lower().split() + [""] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held_out[i] for w in own)
    total = sum(counts.values())
    for r in language_model.text_log_probabilities(docs).collect():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_model_learns_each_rare_word(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    ways = ["amxx red", "boxx blue", "amxx blue", "boxx red"]
    rows = [(i, " ".join([ways[i % 2]] * 6 + ["red blue"])) for i in range(400)] + [(1_000 + i, " ".join([w] * 6)) for i, w in enumerate(ways)]
    got = {r.doc_id: r.score for r in language_model.text_log_probabilities(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1_000] + got[1_001] > got[1_002] + got[1_003] + 0.5


def test_token_files_and_byte_bpe(spark, docs, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as file:
        definition = file.read()
    tokenizer = token_files.Tokenizer.from_buffer(definition)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, definition, path)
    got = {r.doc_id: (r.start, list(r.token_ids)) for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in sorted(texts.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, ids)
        start += len(ids)
    ranks = byte_bpe.read_ranks()
    encoding = byte_bpe.ByteBpe(ranks).encoding
    for r in byte_bpe.encode_texts(docs, ranks).collect():
        assert list(r.token_ids) == encoding.encode_ordinary(texts[r.doc_id] or "")


def test_damaged_block_is_noticed():
    coded = token_files.encode_blocks(np.arange(5_000, dtype=np.uint32) % 70)
    assert (token_files.decode_blocks(coded)[:5_000] == np.arange(5_000) % 70).all()
    with pytest.raises(ValueError):
        token_files.decode_blocks(coded | {"checksums": b"\0" * len(coded["checksums"])})


def test_benchmark_questions(spark):
    item = "A train leaves at 9 and travels 120 km before it meets Anna near the old bridge while 9 people wait there."
    other = item.replace("120 km", "75 miles").replace("Anna", "Boris").replace(" 9 ", " 4 ")
    broken = other.replace("while 4", "while 6")
    rows = [(1, prose(1, 30) + " " + item), (2, other + " " + prose(2, 30)), (3, broken), (4, prose(4, 90)), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in templates.benchmark_matches(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got[1].item_id == 7 and got[1].changed_slots == 0
    assert got[2].item_id == 7 and got[2].changed_slots > 0
    assert not {4, 5, 6} & got.keys()


def held(spark, items, texts):
    """Pairs of places in ``texts`` and ``items``, where the text holds the item."""
    tables = [spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string") for key, rows in (("doc_id", texts), ("item_id", items))]
    return {(r.doc_id, r.item_id) for r in templates.benchmark_matches(*tables).collect()}


def test_benchmark_questions_with_other_names_at_sentence_starts(spark):
    item = "Anna has 12 red pens. Lucas has 7 blue pens. Maria has 5 green pens. Together they need 40 pens for school."
    other = item.replace("Anna", "Boris").replace("Lucas", "Emil").replace("Maria", "Clara")
    within = other.replace("school. Together", "school, together").replace("pens. Together", "pens; together")
    assert held(spark, [item], [other, f"{prose(1, 30)} {other} {prose(2, 30)}", within, prose(3, 60)]) == {(0, 0), (1, 0), (2, 0)}


def test_copies_of_short_questions_and_number_tables(spark):
    short, chinese, table = "What is the capital of Australia?", "中国的首都是哪里？", "3 + 4 = 7, 5 + 6 = 11, 8 + 9 = 17, 2 + 7 = 9, 1 + 5 = 6"
    apples = "Anna buys 3 apples for 2 dollars each and pays at the till. How much?"
    texts = [f"{prose(1, 9)} {short} Canberra.", f"请问{chinese}北京。", f"{prose(2, 9)} {table}", short.replace("Australia", "France")]
    texts += ["4 + 8 = 12, 7 + 9 = 16, 3 + 3 = 6, 6 + 8 = 14, 2 + 9 = 11", apples.replace("3", "7").replace("Anna", "Boris"), prose(3, 60), short]
    assert held(spark, [short, chinese, table, apples], texts) == {(0, 0), (7, 0), (1, 1), (2, 2), (5, 3)}


def test_long_number_tables_join_by_value(spark):
    draw = np.random.default_rng(4)
    numbers = lambda n: " ".join(map(str, draw.integers(0, 1_000, n)))
    table, zeros = numbers(40), "0 " * 40
    texts = [numbers(100_000), f"{numbers(50_000)} {table} {numbers(50_000)}", "0 " * 100_000, f"total: {numbers(30)}"]
    benchmark = [(0, table), (1, zeros)]
    windows = templates._surroundings(templates.pa.array([0]), [texts[2]], None, []).num_rows
    assert windows <= 2 * templates.STRETCH
    assert held(spark, [text for _, text in benchmark], texts) == {(1, 0), (2, 1)}


def test_numbers_of_questions_may_coincide_but_names_stay_consistent(spark):
    boxes = "Tom packs 4 boxes with 6 lamps into the van and drives to the shop."
    loaves = "The baker sells 3 loaves and 3 rolls while the old clerk counts every coin again."
    letters = "Each day Anna sends Boris a long letter and Anna waits until the clerk answers."
    texts = [boxes.replace("4", "5").replace("6", "5"), loaves.replace("3 l", "4 l").replace("3 r", "5 r")]
    texts += [letters.replace("Anna", "Clara"), letters.replace("Anna w", "Emil w"), letters.replace("Anna", "Boris")]
    assert held(spark, [boxes, loaves, letters], texts) == {(0, 0), (1, 1), (2, 2), (4, 2)}


def test_lines_of_rows_that_share_an_id(spark):
    rows = [(i, "shared\nown %d" % i) for i in range(12)] + [(3, None), (None, None), (None, "shared"), (None, "x\nshared")]
    out = common_lines.remove_common_lines(spark.createDataFrame(rows, SCHEMA)).select("document.*", "n_lines", "n_dropped").collect()
    assert {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out if r.doc_id in (3, None)} == {
        (3, "own 3", 2, 1), (3, "", 1, 0), (None, "", 1, 0), (None, "", 1, 1), (None, "x", 2, 1)
    }


def test_one_hot_line_copies_only_its_shard(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "PROBES_PER_TASK", 20)
    monkeypatch.setattr(common_lines, "KEYS_PER_SHARD", 2)
    rows = [(i, f"hot\nline {i % 9}\nown {i}") for i in range(150)]
    out = common_lines.remove_common_lines(spark.createDataFrame(rows, SCHEMA)).select("document.*").collect()
    assert {r.text for r in out} == {f"own {i}" for i in range(150)}


def test_byte_bpe_of_very_long_white_space():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    for run in (" ", "\n", " \n\t\u3000"):
        for n in (9_999, 10_000, 12_345):
            space = (run * n)[:n]
            for text in (space, "a" + space, space + "b", f"a {space}b\n{space} c.{space}7"):
                assert bpe.encode(text).tolist() == bpe.encoding.encode_ordinary(text)
    for text in (" " * 2_000_000 + "end", "x" + "\n" * 2_000_000):
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_top_k_of_very_large_components(spark):
    rows = [(0, [1.0, 0.5]), (1, [1e6, 0.0]), (2, [2e6, 0.0]), (3, [-1e9, 3.0]), (4, [0.1, 1e12])]
    vectors = top_k.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in top_k.nearest(vectors.where("vec_id = 0"), vectors, 4).orderBy("rank").collect()]
    score = lambda x, y: 256 * math.floor(256 * x) + 128 * math.floor(256 * y)
    want = sorted(((-score(*v), i) for i, v in rows if i))
    assert got == [(0, rank, i, -s) for rank, (s, i) in enumerate(want, 1)]
