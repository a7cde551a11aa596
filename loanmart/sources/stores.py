"""Layer stores: datasets partitioned by snapshot date, replaced one snapshot at a time.

Each partition directory (``snapshot_date=YYYY-MM-DD``, optionally under a
further key such as ``label_def=30dpd_6mob``) is one snapshot. A job names the
snapshots it is responsible for and :meth:`SnapshotStore.replace` rewrites
exactly those in a single Spark write:

* rows go out with dynamic partition overwrite, so other snapshots are untouched;
* which snapshots received rows is observed on the write itself; every other
  requested snapshot is overwritten with an empty file, so a re-run that finds
  nothing leaves no stale rows behind;
* one line per snapshot is appended to the store's ``_loads`` log, which
  audits row counts and lets an interrupted backfill tell finished layers
  from unfinished ones.

A snapshot directory is replaced whole, so readers never see a mix of two runs
of the same date once a job has finished.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options under which every text value round-trips exactly: quotes are
# escaped by doubling, padding is kept, NULL is written as \N and the empty
# string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "enforceSchema": "false",  # check every file's own header
}

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


# Joins the values of a multi-column snapshot key into one text key.
KEY_SEPARATOR = "\u0001"

# The most bytes of input files that one task of a write reads. Delivered text takes
# about ten times its compressed size in memory, where it is sorted by snapshot.
READ_BYTES = 16 << 20


class SnapshotNotFound(FileNotFoundError):
    """A snapshot was requested that no job has ever written."""


def _value_text(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10]
    return str(value)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Within this block, scans are cut into parts of at most ``READ_BYTES``.

    Spark's own parts hold up to 128 MB, or one core's share of the input; a few more
    parts than cores then take twice the time of one, since the last begin when the others end.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= READ_BYTES:
        yield
        return
    name = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(name, None)
    spark.conf.set(name, READ_BYTES)
    try:
        yield
    finally:
        if usual is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, usual)


class SnapshotStore:
    """One layer store rooted at ``path``.

    ``fmt`` is ``parquet`` or ``csv``. ``partition_cols`` lists the keys that
    make up a snapshot; the last is normally ``snapshot_date``. ``columns``
    fixes the column order of rows read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fmt: str = "parquet",
        partition_cols: Sequence[str] = ("snapshot_date",),
        columns: Sequence[str] | None = None,
        text_columns: bool = False,
        ddl: str | None = None,
    ):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported store format {fmt!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.partition_cols = list(partition_cols)
        self.columns = list(columns) if columns else None
        # For text stores the partition values come back as strings, exactly
        # as they were written.
        self.text_columns = text_columns
        # The types an empty store reads back with; text if not given.
        self.ddl = ddl

    # ------------------------------------------------------------------ paths
    def snapshot_dir(self, key: Sequence) -> str:
        parts = [f"{c}={_value_text(v)}" for c, v in zip(self.partition_cols, key)]
        return "/".join([self.path, *parts])

    def _snapshot_name(self, key: Sequence) -> str:
        return "/".join(f"{c}={_value_text(v)}" for c, v in zip(self.partition_cols, key))

    @property
    def log_path(self) -> str:
        return f"{self.path}/_loads"

    # ------------------------------------------------------------------ write
    def _key_condition(self, key: Sequence) -> Column:
        return reduce(
            lambda a, b: a & b,
            [F.col(c) == F.lit(v) for c, v in zip(self.partition_cols, key)],
        )

    def _keys_condition(self, keys: Sequence[Sequence]) -> Column:
        """Membership in ``keys`` as one IN test (a partition filter, whatever the key count)."""
        if len(self.partition_cols) == 1:
            return F.col(self.partition_cols[0]).isin([k[0] for k in keys])
        composite = F.concat_ws(
            KEY_SEPARATOR,
            *[
                F.date_format(F.col(c), "yyyy-MM-dd")
                if isinstance(k0, (dt.date, dt.datetime))
                else F.col(c).cast("string")
                for c, k0 in zip(self.partition_cols, keys[0])
            ],
        )
        return composite.isin([KEY_SEPARATOR.join(_value_text(v) for v in k) for k in keys])

    def replace(
        self,
        df: DataFrame,
        keys: Iterable,
        run_id: str | None = None,
        rebalance: bool = True,
    ) -> list[tuple[tuple, int]]:
        """Replace the snapshots named by ``keys`` with the matching rows of ``df``.

        ``keys`` holds one tuple of partition values per snapshot (a bare value
        is accepted when there is one partition column). Rows of other
        snapshots are ignored. Returns ``[(key, row_count), ...]``.

        ``rebalance`` adds an adaptive shuffle on the partition columns, so each
        snapshot gets a few evenly sized files. Turn it off for input that is
        already laid out by snapshot.
        """
        keys = [tuple(k) if isinstance(k, (tuple, list)) else (k,) for k in keys]
        if not keys:
            return []
        run_id = run_id or uuid.uuid4().hex
        rows = df.where(self._keys_condition(keys))
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_cols)
        observation = Observation(f"snapshots_{uuid.uuid4().hex}")
        rows = rows.observe(observation, F.collect_set(F.struct(*self.partition_cols)).alias("written"))
        writer = (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols)
        )
        if self.fmt == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        with small_reads(df.sparkSession):
            writer.format(self.fmt).save(self.path)

        written = self._observed(observation)
        data_schema = T.StructType(
            [f for f in df.schema.fields if f.name not in self.partition_cols]
        )
        empty = [k for k in keys if tuple(_value_text(v) for v in k) not in written]
        if empty:
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(pool.map(lambda k: self._write_empty(k, data_schema), empty))
        counts = self._count_written(keys)
        self._log(run_id, keys, counts)
        return list(zip(keys, counts))

    @staticmethod
    def _observed(observation: Observation) -> set[tuple]:
        """The snapshots that received rows.

        Adaptive execution may drop an input that it finds empty, and the
        observation with it; then nothing was written.
        """
        try:
            return {tuple(map(_value_text, key)) for key in observation.get["written"] or ()}
        except (KeyError, PySparkException):
            return set()

    def _count_written(self, keys: Sequence[Sequence]) -> list[int]:
        """Rows now stored per key; Parquet counts them from the files' footers."""
        try:
            stored = self._reader().load(self.path).where(self._keys_condition(keys))
        except AnalysisException:
            return [0] * len(keys)  # the store holds no files: nothing was written
        per_key = stored.groupBy(*self.partition_cols).agg(F.count(F.lit(1)).alias("n")).collect()
        found = {tuple(_value_text(r[c]) for c in self.partition_cols): r.n for r in per_key}
        return [int(found.get(tuple(_value_text(v) for v in k), 0)) for k in keys]

    def _write_empty(self, key: Sequence, data_schema: T.StructType) -> None:
        empty = self.spark.createDataFrame([], data_schema)
        writer = empty.write.mode("overwrite")
        if self.fmt == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        writer.format(self.fmt).save(self.snapshot_dir(key))

    def _log(self, run_id: str, keys: Sequence[Sequence], counts: Sequence[int]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [
            (run_id, "/".join(f"{c}={_value_text(v)}" for c, v in zip(self.partition_cols, k)), n, now)
            for k, n in zip(keys, counts)
        ]
        self.spark.createDataFrame(entries, LOAD_LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.log_path)

    # ------------------------------------------------------------------- read
    def _reader(self):
        reader = self.spark.read.format(self.fmt)
        if self.fmt == "csv":
            reader = reader.options(**CSV_READ_OPTIONS)
        return reader

    def _finish(self, df: DataFrame, text_keys: bool = True) -> DataFrame:
        if self.text_columns and text_keys:
            for c in self.partition_cols:
                if c in df.columns and not isinstance(df.schema[c].dataType, T.StringType):
                    df = df.withColumn(
                        c,
                        F.date_format(c, "yyyy-MM-dd")
                        if isinstance(df.schema[c].dataType, T.DateType)
                        else F.col(c).cast("string"),
                    )
        if self.columns:
            extras = [c for c in df.columns if c not in self.columns]
            df = df.select(*self.columns, *extras)
        return df

    def read(self, text_keys: bool = True) -> DataFrame:
        """Every snapshot of the store as one table (repeats kept, empty snapshots add nothing).

        With ``text_keys`` off, the partition columns of a text store keep the types that
        Spark finds in the folder names, which spares turning each row's date into text.
        """
        try:
            df = self._reader().load(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self._empty_frame()
            raise
        return self._finish(df, text_keys)

    def read_snapshot(self, key) -> DataFrame:
        """One snapshot; raises :class:`SnapshotNotFound` if it was never written."""
        key = tuple(key) if isinstance(key, (tuple, list)) else (key,)
        directory = self.snapshot_dir(key)
        try:
            df = self._reader().option("basePath", self.path).load(directory)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                if self._snapshot_name(key) in self.written_snapshots([key]):
                    # Written empty: the snapshot ran and produced no rows.
                    return self.read().where(self._key_condition(key))
                raise SnapshotNotFound(f"snapshot {directory} was never written") from err
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self._empty_frame(key)
            raise
        return self._finish(df)

    def written_snapshots(self, keys: Iterable) -> set[str]:
        """Which of ``keys`` some job has written, according to the load log."""
        keys = [tuple(k) if isinstance(k, (tuple, list)) else (k,) for k in keys]
        names = [
            "/".join(f"{c}={_value_text(v)}" for c, v in zip(self.partition_cols, k)) for k in keys
        ]
        found = (
            self.load_log()
            .where(F.col("snapshot").isin(names))
            .select("snapshot")
            .distinct()
            .collect()
        )
        return {r.snapshot for r in found}

    def read_snapshots(self, keys: Iterable, text_keys: bool = True) -> DataFrame:
        """Several snapshots in one scan (partition-pruned); each must have been written.

        ``text_keys`` is as in :meth:`read`.
        """
        keys = [tuple(k) if isinstance(k, (tuple, list)) else (k,) for k in keys]
        written = self.written_snapshots(keys)
        for k in keys:
            name = "/".join(f"{c}={_value_text(v)}" for c, v in zip(self.partition_cols, k))
            if name not in written:
                raise SnapshotNotFound(f"snapshot {self.path}/{name} was never written")
        if not keys:
            return self._empty_frame()
        return self.read(text_keys).where(self._keys_condition(keys))

    def _empty_frame(self, key: Sequence | None = None) -> DataFrame:
        if self.ddl:
            return self.spark.createDataFrame([], self.ddl)
        cols = self.columns or self.partition_cols
        schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
        return self.spark.createDataFrame([], schema)

    def load_log(self) -> DataFrame:
        """The store's load log: one line per snapshot per write."""
        try:
            return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
