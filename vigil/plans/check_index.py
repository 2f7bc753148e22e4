"""Which checks are stored, found without reading the history.

``check_ids`` holds for every cleaned check its id, where its copy came from and the
day it is stored under. The table is split by a hash of the id and sorted by id within
its files, whose row groups carry Bloom filters: the ids of a batch are pushed down to
the scan, which skips the row groups that hold none of them.

It is built when a small batch first asks for it, and kept up from then on. Until then
the few columns are read from the cleaned checks themselves, which serves a large batch
just as well.

Rows are only added. Of several rows of an id the one that landed first counts, which
is the rule for the stored copy as well; adding rows again therefore changes nothing.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.keys import sharing_keys, with_keys
from vigil.sources.warehouse import Warehouse

BUCKETS = 16
# Up to so many ids are pushed down to the scan; a larger batch is joined.
PUSHED_IDS = 1_000
# A bucket with more files than this is merged into sorted ones again.
FILES_PER_BUCKET = 64


def _bucket(monitoring_id):
    return F.pmod(F.xxhash64(monitoring_id), F.lit(BUCKETS)).cast("int")


def index_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("monitoring_id", "landed_at", "source_file", "date", _bucket("monitoring_id").alias("bucket"))


def reset(warehouse: Warehouse) -> None:
    """Forget the index ahead of a new cleaned table; the next lookup builds it."""
    if warehouse.exists("check_ids"):
        warehouse.overwrite("check_ids", warehouse.read("check_ids").limit(0))


def add(warehouse: Warehouse, cleaned: DataFrame) -> None:
    """Enter cleaned checks, and merge buckets that have become many small files."""
    warehouse.append("check_ids", index_rows(cleaned))
    files = Counter(re.search(r"/bucket=(\d+)/", file)[1] for file in warehouse.read("check_ids").inputFiles())
    crowded = [int(bucket) for bucket, count in files.items() if count > FILES_PER_BUCKET]
    if crowded:
        merged = warehouse.read("check_ids").filter(F.col("bucket").isin(crowded)).distinct().checkpoint()
        warehouse.replace_partitions("check_ids", merged, crowded)


def is_built(warehouse: Warehouse) -> bool:
    return not warehouse.read("check_ids").isEmpty()


def add_days(warehouse: Warehouse, days: Sequence[dt.date]) -> None:
    """Enter what is stored under ``days``, after a run that may not have done so."""
    if days and is_built(warehouse):
        add(warehouse, warehouse.read("cleaned_checks").filter(F.col("date").isin(list(days))))


def entries(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Rows of the index for the given ids (monitoring_id)."""
    wanted = ids.select("monitoring_id", _bucket("monitoring_id").alias("bucket")).limit(PUSHED_IDS + 1).collect()
    built = is_built(warehouse)
    if len(wanted) > PUSHED_IDS:
        stored = warehouse.read("check_ids") if built else index_rows(warehouse.read("cleaned_checks"))
        return with_keys(*sharing_keys(stored, ids, ["monitoring_id"]), ["monitoring_id"])
    if not built and warehouse.exists("cleaned_checks"):
        warehouse.overwrite("check_ids", index_rows(warehouse.read("cleaned_checks")))
    # Scans test long lists of values by their range alone unless the session that reads
    # the table says otherwise; the caller's session stays as it is.
    apart = warehouse.spark.newSession()
    apart.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", str(PUSHED_IDS))
    index = Warehouse(apart, warehouse.root).read("check_ids")
    found = [index.limit(0)]
    for bucket in {row["bucket"] for row in wanted}:
        own = [row["monitoring_id"] for row in wanted if row["bucket"] == bucket]
        same = F.col("monitoring_id").isin([i for i in own if i is not None])
        same = same | F.col("monitoring_id").isNull() if None in own else same
        found.append(index.filter((F.col("bucket") == bucket) & same))
    return reduce(DataFrame.unionByName, found)


def stored_copies(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Of the given distinct ids those that are stored: ``_stored_id``, and where and when
    the stored copy landed and its day, as ``_stored_file``, ``_stored_landed`` and
    ``_stored_date``."""
    copy = F.min(F.struct("landed_at", "source_file", "date")).alias("copy")
    return entries(warehouse, ids).groupBy("monitoring_id").agg(copy).select(
        F.col("monitoring_id").alias("_stored_id"), F.col("copy.landed_at").alias("_stored_landed"), F.col("copy.source_file").alias("_stored_file"),
        F.col("copy.date").alias("_stored_date"))
