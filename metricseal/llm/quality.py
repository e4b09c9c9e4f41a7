"""Document quality by regularised quadratic discriminant analysis.

Each document is described by transformed statistics of its whole text. Every
class (good, poor) gets a mean and a covariance shrunk towards its diagonal. A
document's score is the posterior probability of the good class, from the
difference of the two Gaussian log-densities; Mahalanobis distances are solved
with Cholesky factors computed once per model.

Class means and covariances are sums over all labelled rows, built by Spark; only
those sums (a few hundred numbers) reach the driver.

Defined results: a null or empty text has all-zero statistics and is scored like
any other. Labels other than 0 and 1, and labels without a document, are ignored.
Repeated rows count as often as they occur. With a class absent from the labels
every score is the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.llm.corpus import fold_of, map_batches, read_table, read_texts, stored, texts_of

THRESHOLD = 0.3
SHRINKAGE = 0.02
RIDGE = 1e-4
FOLDS = 5

_BYTES = np.arange(256)
#: Byte classes whose share of a text is a statistic.
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b"!#$%&*")),
        np.isin(_BYTES, list(b"|<>{}[]=_\\/~^+")),
        np.isin(_BYTES, list(b".,;:?'\"()-")),
        _BYTES == 10,
    ]
).astype(float)
N_STATISTICS = len(_CLASSES) + 5


def text_statistics(text: str) -> np.ndarray:
    """Transformed statistics of one whole text; square roots tame the long tails of shares."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(N_STATISTICS)
    n = len(words)
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    repeated = sum(map(eq, words, islice(words, 1, None))) / n
    distinct = len(set(words))
    lines = raw.split(b"\n")
    return np.concatenate(
        [
            np.sqrt(shares),
            [
                np.log1p(n),
                np.log(len(raw) / n),
                np.sqrt(repeated),
                np.log(distinct) / np.log(n + 1),
                np.sqrt(1 - len(set(lines)) / len(lines)),
            ],
        ]
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = [text_statistics(t) for t in texts_of(batch)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """A fitted model: per class the log prior, mean, Cholesky factor and log-determinant."""

    log_prior: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    constant: float | None = None

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        if self.constant is not None:
            return np.full(len(x), self.constant)
        density = []
        for prior, mean, factor, log_det in zip(self.log_prior, self.means, self.factors, self.log_dets):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(prior - 0.5 * (log_det + (z * z).sum(axis=0)))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on rows (label, x); the sums of x and of its products are built by Spark."""
    d = N_STATISTICS
    terms = [F.sum(F.col("x")[i]) for i in range(d)]
    terms += [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(i, d)]
    rows = (
        labelled.where(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"), F.array(*terms).alias("sums"))
        .collect()
    )
    found = {int(r.label): r for r in rows}
    total = sum(r.n for r in rows)
    if len(found) < 2:
        return Discriminant(*[np.zeros(0)] * 4, constant=float(next(iter(found))) if found else 0.5)
    priors, means, factors, log_dets = [], [], [], []
    upper = np.triu_indices(d)
    for label in (0, 1):
        n, sums = found[label].n, np.array(found[label].sums)
        mean = sums[:d] / n
        second = np.zeros((d, d))
        second[upper] = sums[d:] / n
        second = second + np.triu(second, 1).T
        cov = second - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(cov), 0))
        cov = (1 - shrinkage) * cov + shrinkage * diagonal + RIDGE * np.eye(d)
        factor = np.linalg.cholesky(cov)
        priors.append(np.log(n / total))
        means.append(mean)
        factors.append(factor)
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.array(priors), np.array(means), np.array(factors), np.array(log_dets))


def score_statistics(rows: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) from (doc_id, x)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return map_batches(rows.select("doc_id", "x"), run, "doc_id long, score double")


def training_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, label) of the documents that are not held out."""
    return labels.select("doc_id", F.col("quality").alias("label")).where(fold_of(F.col("doc_id"), FOLDS) != 0)


def quality_scores(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) marks good documents with 1. Labels of held-out
    documents, one fold in five by id, are never used.
    """
    statistics = stored(with_statistics(docs), "text-statistics")
    model = fit_discriminant(statistics.join(training_labels(labels), "doc_id"), shrinkage)
    return score_statistics(statistics, model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, learning from the labelled ones."""
    return quality_scores(read_texts(spark, data_dir), read_table(spark, data_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be poor.

    Every row is judged by its own text, also where ids are null or repeated.
    """
    known = training_labels(read_table(spark, data_dir, "labels"))
    model = fit_discriminant(with_statistics(docs).join(known, "doc_id"))

    def good(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.scores(np.stack([text_statistics(t) for t in texts_of(batch)])) >= THRESHOLD))

    return map_batches(docs, good, docs.schema)
