"""Landed copies of the topics: one envelope table per topic under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.schemas import ENVELOPE, TOPICS

TABLES = tuple(TOPICS)


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A landed topic table as a bounded DataFrame in the envelope schema.

    Parquet splits by row group, so a table landed as a few large row groups
    scans, and decodes its JSON, in a few tasks.  For such landings the session
    setting ``spark.ledgerstream.decodePartitions`` names how many partitions to
    deal the records to, by (partition, offset), before they are decoded; the
    later removal of landing copies reuses that partitioning.  It is unset by
    default, as it shuffles whole payloads.
    """
    if table not in TOPICS:
        raise ValueError(f"unknown landed table {table!r}")
    df = spark.read.parquet(table_path(base_dir, table))
    df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])
    partitions = spark.conf.get("spark.ledgerstream.decodePartitions", None)
    return df.repartition(int(partitions), "partition", "offset") if partitions else df


def stream_landed(spark: SparkSession, base_dir: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic table as an unbounded stream, read from its first file.

    The file source takes a folder: a table stored as one file is read from its
    parent folder with a glob filter on its file name.
    """
    path = table_path(base_dir, table)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = spark._jvm.org.apache.hadoop.fs.Path(path)
    jfs = fs.getFileSystem(spark._jsc.hadoopConfiguration())
    if jfs.exists(fs) and jfs.getFileStatus(fs).isFile():
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)
    return reader.parquet(path)
