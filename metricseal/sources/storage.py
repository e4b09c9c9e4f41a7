"""Where results are written, and the generic table writers.

Results go to a shared folder. By default that is a subfolder of the session's
``spark.checkpoint.dir``, which on a cluster names storage every executor sees.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "spark.metricseal.output.dir"


def shared_root(spark: SparkSession) -> str:
    """Root folder for written tables, evidence and streaming progress."""
    conf = spark.conf
    explicit = conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit
    checkpoint = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return os.path.join(checkpoint.rstrip("/"), "metricseal")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.metricseal.output.dir) to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="metricseal-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    conf.set(OUTPUT_CONF, local)
    return local


def workspace_for(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder.

    The same input and job always map to the same folder, so a job that was
    stopped finds what it has done so far.
    """
    digest = hashlib.sha256(qualified(spark, data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), job, digest)


def run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new folder for one run of a job, so that results of earlier runs stay readable."""
    return os.path.join(workspace_for(spark, data_dir, job), f"run-{uuid.uuid4().hex}")


def input_files(table: DataFrame) -> DataFrame:
    """(path, size, changed) of the files behind ``table``."""
    names = {"path": "file_path", "size": "file_size", "changed": "file_modification_time"}
    return table.select(*[F.col(f"_metadata.{field}").alias(name) for name, field in names.items()]).distinct()


def input_version(*tables: DataFrame) -> str:
    """Short digest of the files behind ``tables``: their paths, sizes and times of change."""
    parts = []
    for table in tables:
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        parts.append(table.select(file.alias("file")).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0])
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:12]


def write_text(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write one text file at ``path``, replacing it."""
    hpath, fs = _file_system(spark, path)
    out = fs.create(hpath, True)
    try:
        for line in lines:
            out.write(bytearray(f"{line}\n".encode()))
    finally:
        out.close()


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def hidden_file_digests(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """(relative path, SHA-256) of the non-empty files below ``folder`` that lie in or are names starting with '.' or '_'."""
    hpath, fs = _file_system(spark, qualified(spark, folder))
    if is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        # Such a file system hides its own checksum files.
        fs = fs.getRawFileSystem()
    digests = spark.sparkContext._jvm.org.apache.commons.codec.digest.DigestUtils
    base = hpath.toUri().getPath().rstrip("/") + "/"
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next()
        name = file.getPath().toUri().getPath()[len(base) :]
        if file.getLen() > 0 and any(part[0] in "._" for part in name.split("/")):
            stream = fs.open(file.getPath())
            try:
                yield name, digests.sha256Hex(stream)
            finally:
                stream.close()


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from every working directory."""
    hpath, fs = _file_system(spark, path if "://" in path else os.path.abspath(path))
    return str(fs.makeQualified(hpath).toString())


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, never reused folder for intermediate files of one run."""
    return os.path.join(shared_root(spark), "scratch", f"{label}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, fully replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return a scan of the written files.

    The written table cuts the lineage: later steps read the files, so a lost
    executor costs a re-read of stored data rather than a rebuild from raw input.
    The declared schema of ``df`` is kept on the way back.
    """
    write_table(df, path, partition_by)
    back = read_written(spark, path, df.schema)
    return back.select(*df.columns)


def store_many(spark: SparkSession, items: dict[str, tuple[DataFrame, str]], parallelism: int = 4) -> dict[str, DataFrame]:
    """Store several independent tables at once; returns name -> stored scan.

    The writes are submitted as concurrent Spark jobs, so small tables do not
    wait for each other and the cluster's slots are shared between them.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        futures = {name: pool.submit(store, spark, df, path) for name, (df, path) in items.items()}
        return {name: f.result() for name, f in futures.items()}


def materialize(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Publish ``df`` as the named table ``name`` stored at ``location``.

    Earlier content is replaced completely, so publishing twice never doubles
    the table. Returns the published table scanned back by name.
    """
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view named ``name``, replacing an earlier one.

    A view is evaluated when it is read, the counterpart of a published table
    for staging steps that need no storage of their own.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    hpath, fs = _file_system(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))
