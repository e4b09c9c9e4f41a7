"""The stages that clean a document table, one by one and in a row, on made-up rows with nulls and repeats."""

import os
import random

import pytest

from metricseal.llm.byte_bpe import tokenized
from metricseal.llm.common_lines import without_common_lines
from metricseal.llm.quality import keep_good
from metricseal.llm.simhash import keep_one_of_each_group
from metricseal.llm.templates import without_benchmark_questions

#: Columns beyond the usual ones are named like those that stages use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, score double, label int"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "lten rdan sket mpo nther vish".split()]
QUESTION = "Which of the seven old bridges across the northern river was built before the great flood of the last century?"


def good(seed):
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choices(WORDS, k=12)).capitalize() + "." for _ in range(6))


def poor(seed):
    return good(seed).upper().replace(" ", " $$$ ### ")


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 0.0, 0) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_quality_judges_each_row_by_its_text(spark, folder):
    fine = [(i, good(i)) for i in range(100)] + [(None, good(500)), (150, good(501))]
    junk = [(i, poor(i)) for i in range(100, 200)] + [(None, poor(502)), (50, poor(503))]
    out = keep_good(spark, table(spark, fine + junk), folder)
    assert out.columns == table(spark, fine).columns
    assert kept(out) == sorted(fine, key=str)


def test_one_of_each_group_stays(spark, folder):
    rows = [(7, good(1)), (3, good(1)), (None, good(1)), (3, good(2)), (3, good(2)), (None, good(3)), (None, good(3)), (9, None), (8, "")]
    want = [(3, good(1)), (3, good(2)), (None, good(3)), (8, "")]
    out = keep_one_of_each_group(spark, table(spark, rows), folder)
    assert kept(out) == sorted(want, key=str)
    assert out.columns == table(spark, rows).columns


def test_benchmark_questions_go_whatever_the_id(spark, folder):
    clean = [(1, good(1)), (None, good(2)), (2, None), (2, ""), (None, None)]
    rows = clean + [(None, f"{good(3)} {QUESTION}"), (1, f"{QUESTION} {good(4)}")]
    assert kept(without_benchmark_questions(spark, table(spark, rows), folder)) == sorted(clean, key=str)


def test_all_stages_in_a_row(spark, folder):
    footer = "\nall rights reserved by the made-up press"
    fine = {i: good(i) for i in range(100)}
    rows = [(i, t + footer) for i, t in fine.items()] + [(i, poor(i)) for i in range(100, 200)]
    rows += [(300, fine[5] + footer), (301, f"{good(301)}\n{QUESTION}"), (None, good(302)), (None, good(302))]
    for docs, want in ((table(spark, rows), [*fine.values(), good(302)]), (table(spark, rows).limit(0), [])):
        for stage in (keep_good, without_common_lines, keep_one_of_each_group, without_benchmark_questions):
            docs = stage(spark, docs, folder)
        assert sorted(r.text for r in docs.collect()) == sorted(want)
        tokens = tokenized(spark, docs, folder)
        assert tokens.where("size(token_ids) > 0").count() == len(want)
