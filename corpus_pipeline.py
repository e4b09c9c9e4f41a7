"""Clean a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
kept. Results between stages are written as Parquet, so a stage that is lost can
be run again from the files of its predecessor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metricseal.llm.byte_bpe import tokenized
from metricseal.llm.common_lines import without_common_lines
from metricseal.llm.corpus import read_table, stored
from metricseal.llm.quality import keep_good
from metricseal.llm.simhash import keep_one_of_each_group
from metricseal.llm.templates import without_benchmark_questions

STAGES = [
    ("quality", keep_good),
    ("common lines", without_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark questions", without_benchmark_questions),
    ("token ids", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
