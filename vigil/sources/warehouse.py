"""The star-schema warehouse: Parquet tables under one root folder.

``dim_api``, ``dim_date`` and the other small tables are unpartitioned. Each write
of one of them makes a new version in a folder of its own, and readers take the
newest complete one: a write that is cut off leaves the table as it was. The fact tables and
the cleaned-checks and daily-metrics tables are partitioned by day, so a load
rewrites only the days it touches (dynamic partition overwrite) and reports
that filter on a day range read only those partitions.

``upsert`` gives the INSERT-OR-REPLACE semantics of a keyed table: the new
batch wins, rows of untouched days stay, and when a key moves to another day
its old copy leaves the old day. Before days are rewritten the merged rows
are checkpointed into the shared checkpoint folder, which cuts the lineage to
the files being replaced and lets a lost executor be recovered from reliable
storage rather than by re-reading them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import schemas as S
from vigil.functions.keys import sharing_keys, with_keys
from vigil.session import broadcast_if_small, checkpoint_root, staged


@dataclass(frozen=True)
class TableSpec:
    key: tuple[str, ...]
    schema: str
    partition: str | None = None
    # True when a key may appear under a different partition in a later batch.
    keys_move: bool = False
    # Rows of a partition are stored in this order, so that a scan for one value
    # skips the row groups of the others.
    order: str | None = None
    # Parquet writer options, such as Bloom filters.
    options: tuple[tuple[str, str], ...] = ()


_SCORES = ", ".join(f"{name} double" for name in S.SCORE_COLUMNS)
# Small row groups with a Bloom filter each, and short pages: a lookup of some ids
# skips the others.
_BY_ID = (
    ("parquet.bloom.filter.enabled#monitoring_id", "true"),
    ("parquet.bloom.filter.expected.ndv#monitoring_id", "200000"),
    ("parquet.block.size", str(8 * 1024 * 1024)),
    ("parquet.page.row.count.limit", "2000"),
)

TABLES: dict[str, TableSpec] = {
    "dim_api": TableSpec(("api_key",), "api_key string, api_name string, api_url string, api_category string"),
    "dim_date": TableSpec(("date_key",), "date_key int, full_date date, month int, quarter int, year int"),
    "cleaned_checks": TableSpec(
        ("monitoring_id",),
        "monitoring_id string, api_name string, timestamp timestamp, status_code int, response_time_ms double, "
        "response_size_bytes bigint, availability_flag int, error_message string, landed_at timestamp, "
        "source_file string, timestamp_filled boolean, date date",
        "date", keys_move=True),
    # Where the stored copy of each check came from; see vigil.plans.check_index.
    "check_ids": TableSpec(
        ("monitoring_id",), "monitoring_id string, landed_at timestamp, source_file string, date date, bucket int",
        "bucket", order="monitoring_id", options=_BY_ID),
    # With the totals behind the scores, to which later checks are added.
    "daily_metrics": TableSpec(
        ("api_name", "date"),
        "api_name string, checks bigint, available bigint, successful bigint, latency_sum decimal(30,2), latencies bigint, "
        f"{_SCORES}, date date",
        "date"),
    "fact_api_checks": TableSpec(
        ("check_key",),
        "check_key string, api_key string, status_code int, response_time_ms double, response_size_bytes bigint, "
        "availability_flag int, check_ts timestamp, date_key int",
        "date_key", keys_move=True, order="api_key"),
    "fact_api_metrics": TableSpec(("metric_key",), f"metric_key string, api_key string, {_SCORES}, date_key int", "date_key"),
    "quarantine_checks": TableSpec(
        ("monitoring_id",), "monitoring_id string, api_name string, reason string, date date",
        "date", keys_move=True, order="api_name"),
    "quarantine_metrics": TableSpec(("api_name", "date"), "api_name string, date date, reason string"),
    "availability_alerts": TableSpec(
        ("first_check_id",),
        "first_check_id string, api_name string, raised_at timestamp, lowest_uptime double, resolved_at timestamp, date date",
        "date", keys_move=True),
    "rejected_files": TableSpec(("file_name",), "file_name string, landed_at timestamp"),
    "monthly_report": TableSpec(
        ("api_name", "year", "month"),
        "api_name string, year int, month int, avg_sla_score double, avg_reliability_score double, avg_health_score double, "
        "avg_uptime_percentage double, avg_error_rate double, avg_response_time_ms double"),
    "file_audit": TableSpec(
        ("file_name",),
        "file_name string, landed_at timestamp, rejected boolean, records bigint, loaded_checks bigint, rejected_checks bigint"),
    "run_stages": TableSpec(("run", "stage"), "run int, stage string, input string, rows bigint"),
    "pending_days": TableSpec(("date",), "date date"),
}


def _digests(rows: DataFrame, part: str) -> dict:
    """Number and digest of the rows of each partition, in any order."""
    row_hash = F.xxhash64(*rows.columns)
    found = rows.groupBy(part).agg(F.count(F.lit(1)), F.bit_xor(row_hash), F.sum(F.pmod(row_hash, F.lit(2**31 - 1))))
    return {value: tuple(digest) for value, *digest in found.collect()}


# Versions of a small table that stay readable while newer ones are written.
VERSIONS_KEPT = 3


class Warehouse:
    """Tables of one warehouse root (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_versions: dict[str, list[str]] = {}
        checkpoint_root(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _versions(self, name: str) -> list[tuple[str, bool]]:
        """Version folders of an unpartitioned table in order, and whether each is
        complete."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(folder):
            return []
        found = [s.getPath() for s in store.listStatus(folder) if s.getPath().getName().startswith("version-")]
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        return sorted((p.getName(), store.exists(path(p, "_SUCCESS"))) for p in found)

    def _write_version(self, name: str, df: DataFrame) -> None:
        """Write the next version; of those this object wrote, drop the old ones."""
        versions = self._versions(name)
        number = int(versions[-1][0].removeprefix("version-")) + 1 if versions else 1
        path = f"{self.path(name)}/version-{number:010d}"
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
        own = self._own_versions.setdefault(name, [])
        own.append(path)
        while len(own) > VERSIONS_KEPT:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(own.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)

    def _schema_marker(self, name: str) -> str:
        # Folders starting with "_" are skipped by the Parquet reader.
        return f"{self.path(name)}/_schema"

    def try_read(self, name: str) -> DataFrame | None:
        """The table, or None when it has not been written yet. A table
        written without rows is read back, empty, with the schema it was
        written with."""
        if TABLES[name].partition is None:
            complete = [version for version, done in self._versions(name) if done]
            return self.spark.read.parquet(f"{self.path(name)}/{complete[-1]}") if complete else None
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            pass
        try:
            text = self.spark.read.text(self._schema_marker(name)).first()
        except AnalysisException:
            return None
        if text is None:
            return None
        schema = T.StructType.fromJson(json.loads(text[0]))
        return self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        return self.try_read(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table; until rows are written to it, it is empty."""
        df = self.try_read(name)
        return self.spark.createDataFrame([], TABLES[name].schema) if df is None else df

    def _writer(self, df: DataFrame, name: str, mode: str, dynamic: bool, by_day: bool = False):
        spec = TABLES[name]
        if spec.partition:
            # Adaptive execution groups rows of a day into few tasks (and
            # splits a day that is too large), so each day gets a few files of
            # sensible size rather than one small file per task. Rows that come
            # ``by_day``, as from a table split by day, are grouped already.
            if not by_day:
                df = df.hint("rebalance", spec.partition)
            if spec.order:
                df = df.sortWithinPartitions(spec.partition, spec.order)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        return writer.options(**dict(spec.options))

    def overwrite(self, name: str, df: DataFrame, by_day: bool = False) -> None:
        """Replace the whole table. Without rows, its schema is kept next to
        it, so that the empty table can still be read. ``by_day`` says, here and below,
        that each task holds the rows of few days, which saves a shuffle."""
        if TABLES[name].partition is None:
            self._write_version(name, df)
            return
        written = Observation(f"write_{name}_{uuid.uuid4().hex}")
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        self._writer(counted, name, "overwrite", dynamic=False, by_day=by_day).parquet(self.path(name))
        if self._wrote_nothing(written, name):
            (
                self.spark.createDataFrame([(df.schema.json(),)], "schema string")
                .coalesce(1)
                .write.mode("overwrite")
                .text(self._schema_marker(name))
            )

    def _wrote_nothing(self, written: Observation, name: str) -> bool:
        try:
            return written.get["rows"] == 0
        except Exception:
            # A plan the optimizer proved empty carries no metrics: look at
            # what was written instead.
            try:
                self.spark.read.parquet(self.path(name)).schema
                return False
            except AnalysisException:
                return True

    def append(self, name: str, df: DataFrame, by_day: bool = False) -> None:
        """Add rows; the caller guarantees their keys are new."""
        self._writer(df, name, "append", dynamic=False, by_day=by_day).parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partitions: list, by_day: bool = False) -> None:
        """Rewrite exactly ``partitions`` with the rows of ``df``.

        ``df`` must be materialised (checkpointed or read from elsewhere). A
        listed partition without rows in ``df`` is left empty.
        """
        spec = TABLES[name]
        self._writer(df, name, "overwrite", dynamic=True, by_day=by_day).parquet(self.path(name))
        present = {r[0] for r in df.select(spec.partition).distinct().collect()}
        empty_schema = df.drop(spec.partition).schema
        for value in set(partitions) - present:
            folder = f"{self.path(name)}/{spec.partition}={value}"
            if self._exists(folder):
                self.spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(folder)

    def upsert(
        self, name: str, batch: DataFrame, moved_from: list | None = None, retired: DataFrame | None = None,
        by_day: bool = False,
    ) -> list:
        """Insert or replace ``batch`` rows by the table key.

        For a table whose keys may move between partitions, the rows that the
        batch replaces are looked for (``_upsert_moving``), unless the caller already
        knows their partitions and passes ``moved_from``. Keys in ``retired`` (same key
        columns) are removed from the partitions rewritten. Returns the
        partitions written (empty for unpartitioned tables).

        ``batch`` is read several times; it should be cheap to recompute (read
        from a table, or checkpointed by the caller). Only the merged rows of days
        are checkpointed, because they are read from the files being replaced.
        """
        spec = TABLES[name]
        keys = list(spec.key)
        old = self.try_read(name)
        if old is None:
            self.overwrite(name, batch, by_day)
            return []
        batch = batch.select(*old.columns)
        batch_keys = batch.select(*keys)
        if retired is not None:
            batch_keys = batch_keys.unionByName(retired.select(*keys))
        if spec.partition is None:
            self.overwrite(name, with_keys(old, batch_keys, keys, absent=True).unionByName(batch))
            return []
        part = spec.partition
        if spec.keys_move and moved_from is None:
            return self._upsert_moving(name, old, batch, retired, by_day)
        # Bounded by the number of partitions (days), not by rows.
        touched = sorted({r[0] for r in batch.select(part).distinct().collect()} | set(moved_from or []))
        if not touched:
            return []
        merged = (
            with_keys(old.filter(F.col(part).isin(touched)), batch_keys, keys, absent=True)
            .unionByName(batch)
            .checkpoint()
        )
        self.replace_partitions(name, merged, touched)
        return touched

    def _upsert_moving(
        self, name: str, old: DataFrame, batch: DataFrame, retired: DataFrame | None, by_day: bool
    ) -> list:
        """Upsert rows whose older copies may be in any partition. A partition that holds
        just what the batch has for it stays as it is, those with replaced or retired rows
        are rewritten, and the others' new rows are added to them."""
        keys, part = list(TABLES[name].key), TABLES[name].partition
        stored, coming = _digests(old, part), _digests(batch, part)
        changed = [value for value, digest in coming.items() if stored.get(value) != digest]
        batch = batch.filter(F.col(part).isin(changed))
        outdated = [value for value in stored if value in changed or value not in coming]
        leaving: list = []
        if outdated:
            wanted = batch.select(*keys) if retired is None else batch.select(*keys).unionByName(retired.select(*keys))
            older = old.filter(F.col(part).isin(outdated)).select(*keys, part)
            replaced = with_keys(*sharing_keys(older, wanted, keys), keys).checkpoint()
            leaving = [r[0] for r in replaced.select(part).distinct().collect()]
        if leaving:
            rewritten = F.col(part).isin(leaving)
            kept = with_keys(old.filter(rewritten), broadcast_if_small(replaced.select(*keys)), keys, absent=True)
            merged = kept.unionByName(batch.filter(rewritten)).hint("rebalance", part)
            self.replace_partitions(name, staged(merged, "upsert"), leaving, by_day=True)
        added = [value for value in changed if value not in leaving]
        if added:
            self.append(name, batch.filter(F.col(part).isin(added)), by_day)
        return sorted({*changed, *leaving})

    def ready(self) -> bool:
        """True when dim_api exists and holds at least one row; never raises."""
        try:
            return self.read("dim_api").limit(1).count() > 0
        except Exception:
            return False
