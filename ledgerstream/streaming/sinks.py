"""Keyed tables written by micro-batches.

``UpsertTable`` is merged on read: every micro-batch writes its rows into a
folder of its own (``batch=<id>``), replaced as a whole if the batch is run
again after a failure, so a retried batch never adds rows twice.  Reading
keeps one row per key: the one from the newest batch, or the greatest by
given columns when late records must not replace newer ones.

``compact`` merges batches into parts, to which keys are dealt by their hash.
It rewrites only the parts that hold a changed key, so its cost follows the
changes and not the size of the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class UpsertTable:
    def __init__(self, path: str, keys: list[str], newest_by: list[str] | None = None,
                 schema: StructType | None = None, parts: int = 16):
        """``parts`` should leave about a file's worth of rows in each; a table merged in another number is merged anew."""
        self.path = path.rstrip("/")
        self.keys = keys
        self.newest_by = newest_by
        self.schema = schema
        self.merged = f"{self.path}/_merged/{parts}"
        self.part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's changed rows; idempotent per batch id."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write_batch(df, batch_id)

    def _batches(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _empty(self, spark: SparkSession) -> DataFrame | None:
        return None if self.schema is None else spark.createDataFrame([], self.schema)

    def _finished(self, spark: SparkSession, folder: str, prefix: str = "") -> int | None:
        """The greatest number among the completely written folders ``<prefix><number>`` in ``folder``."""
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        written = [p for p in (status.getPath() for status in fs.listStatus(path)) if p.getName().startswith(prefix)
                   and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return max((int(p.getName().removeprefix(prefix)) for p in written), default=None)

    def newest_batch(self, spark: SparkSession) -> int:
        """The id of the newest batch, also if it has no rows; -1 before the first."""
        newest = self._finished(spark, self.path, "batch=")
        return -1 if newest is None else newest

    def merged_parts(self, spark: SparkSession, upto: int) -> dict[int, list[str]]:
        """The folders that hold each part, newest first, as of the compaction that covers batch ``upto``.

        Only the first is read. The others served readers of older compactions.
        """
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.merged}/*/__part=*")
        found: dict[int, list[tuple[int, str]]] = {}
        for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path):
            at = status.getPath()
            covers = int(at.getParent().getName())
            # An unfinished compaction covers a later batch than any finished one.
            if covers <= upto:
                found.setdefault(int(at.getName().removeprefix("__part=")), []).append((covers, at.toString()))
        return {part: [folder for _, folder in sorted(folders, reverse=True)] for part, folders in found.items()}

    def _newest(self, df: DataFrame, *dealt_by: str) -> DataFrame:
        """One row per key."""
        keys = [*dealt_by, *self.keys]
        rest = [c for c in df.columns if c not in (*keys, "batch")]
        order = [F.col(c).alias(f"__o{i}") for i, c in enumerate([*(self.newest_by or []), "batch"])]
        newest = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest, "batch")).alias("__n"))
        return newest.select(*keys, *[F.col(f"__n.{c}").alias(c) for c in [*rest, "batch"]]).select(*df.columns)

    def _current(self, spark: SparkSession) -> DataFrame | None:
        """One row per key, with the batch that it comes from."""
        df, upto = self._batches(spark), self._finished(spark, self.merged)
        if df is None or upto is None:
            return None if df is None else self._newest(df)
        folders = [folders[0] for folders in self.merged_parts(spark, upto).values()]
        old = spark.read.schema(df.schema).parquet(*folders) if folders else df.limit(0)
        return old if self.newest_batch(spark) <= upto else self._newest(old.unionByName(df.filter(F.col("batch") > upto)))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current table: one row per key.

        A table that no batch has written yet reads as empty when its schema
        was given, and as None otherwise.
        """
        df = self._current(spark)
        return self._empty(spark) if df is None else df.drop("batch")

    def read_newest(self, spark: SparkSession) -> DataFrame | None:
        """The rows of the newest batch, for tables that every batch writes as a whole."""
        newest = self.newest_batch(spark)
        return self._empty(spark) if newest < 0 else self.read_batch(spark, newest)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return spark.read.parquet(f"{self.path}/batch={batch_id}")

    def compact(self, spark: SparkSession) -> None:
        """Merge the batches since the last call into the parts whose keys they change.

        Batches and replaced parts stay where they are, so a reader that began before is not disturbed.
        """
        newest, upto = self.newest_batch(spark), self._finished(spark, self.merged)
        if newest <= (-1 if upto is None else upto):
            return
        changed = self._batches(spark).filter(F.col("batch").between(-1 if upto is None else upto + 1, newest))
        rows = changed
        if upto is not None:
            parts = self.merged_parts(spark, upto)
            hit = [parts[r.part][0] for r in changed.select(self.part.alias("part")).distinct().collect() if r.part in parts]
            if hit:
                rows = spark.read.schema(changed.schema).parquet(*hit).unionByName(changed)
        (self._newest(rows.withColumn("__part", self.part).repartition("__part"), "__part")
         .write.mode("overwrite").partitionBy("__part").parquet(f"{self.merged}/{newest}"))


def append_batch(path: str):
    """A foreachBatch writer appending each batch to its own folder (idempotent per batch id)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return write
