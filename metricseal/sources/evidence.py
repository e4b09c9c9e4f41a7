"""Evidence files: one JSON document per certificate, the scorecard, and a hash manifest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricseal.operators.certification import GATE_TYPE
from metricseal.sources.storage import hidden_file_digests, qualified, store, write_text

CERTIFICATE_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("definition_source", T.StringType()),
        T.StructField("gates", GATE_TYPE),
        T.StructField("semantic_value", T.DoubleType()),
        T.StructField("reference_value", T.DoubleType()),
        T.StructField("variance_pct", T.DoubleType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("checksum", T.StringType()),
    ]
)

MANIFEST_NAME = "MANIFEST.sha256"


def write_certificate_json(certs: DataFrame, folder: str) -> None:
    """Write each certificate as one JSON document in ``folder/metric=<name>/``.

    Null fields are written explicitly and gates stay an ordered list. Rows are
    first grouped by metric so each metric folder holds exactly one document.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in CERTIFICATE_SCHEMA.fieldNames()]), {"ignoreNullFields": "false"})
    (
        certs.select(F.col("metric").alias("metric_key"), doc.alias("value"))
        .repartition("metric_key")
        .write.mode("overwrite")
        .partitionBy("metric_key")
        .text(folder)
    )


def read_certificate_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read certificate documents back into typed rows."""
    docs = spark.read.text(folder).select(F.from_json("value", CERTIFICATE_SCHEMA).alias("c"))
    return docs.select("c.*")


def write_scorecard(card: DataFrame, folder: str) -> None:
    """The scorecard as JSON lines, one per metric, in metric order."""
    card.coalesce(1).write.mode("overwrite").json(folder)


def evidence_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of every non-empty evidence file below ``folder``, sorted by relative path.

    The manifest itself is excluded, with the checksum that a file system may keep
    beside it. Spark hashes the files it can read; it skips names that start with '.'
    or '_', which hold a few bytes of bookkeeping each and are hashed as they are listed.
    """
    root = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    base = qualified(spark, folder).rstrip("/") + "/"
    rel = F.expr(f"substring(path, {len(base) + 1})")
    visible = root.where(F.col("length") > 0).select(rel.alias("file"), F.sha2("content", 256).alias("sha256"))
    hidden = spark.createDataFrame(list(hidden_file_digests(spark, folder)), "file string, sha256 string")
    own = [MANIFEST_NAME, f".{MANIFEST_NAME}.crc"]
    return visible.unionByName(hidden.join(visible, "file", "left_anti")).where(~F.col("file").isin(own)).orderBy("file")


def write_manifest(manifest: DataFrame, folder: str) -> str:
    """Write ``folder/MANIFEST.sha256``: a ``digest  file`` line per file, sorted, as ``sha256sum -c`` reads it."""
    target = os.path.join(folder, MANIFEST_NAME)
    rows = manifest.orderBy("file").toLocalIterator()
    write_text(manifest.sparkSession, target, (f"{row.sha256}  {row.file}" for row in rows))
    return target


def pack_evidence(spark: SparkSession, folder: str, rows_path: str) -> DataFrame:
    """Hash the evidence folder, write its manifest, and return the manifest rows.

    The rows are stored first, so that replacing an earlier manifest never
    removes a file the hashing step still has to read.
    """
    rows = store(spark, evidence_manifest(spark, folder), rows_path)
    write_manifest(rows.orderBy("file"), folder)
    return rows.orderBy("file")
