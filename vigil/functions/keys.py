"""Surrogate keys of the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import checkpoint_root, is_small

# Up to so many key hashes (8 bytes each) are sent to every executor, to tell rows that
# need a shuffle from those that don't. With more, all rows are shuffled.
MAX_HASHES = 5_000_000


def api_key(name: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the service name."""
    return F.md5(name)


def date_key(date: Column) -> Column:
    """yyyymmdd integer of a date."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def metric_key(api_key_col: Column, date_key_col: Column) -> Column:
    """Key of a daily metrics row: api_key + '_' + date_key."""
    return F.concat(api_key_col, F.lit("_"), date_key_col.cast("string"))


def with_keys(rows: DataFrame, keys: DataFrame, names: list[str], absent: bool = False) -> DataFrame:
    """The rows whose key occurs in ``keys`` or, with ``absent``, doesn't; null is a
    key like any other."""
    same = reduce(Column.__and__, [F.col(f"_row.{n}").eqNullSafe(F.col(f"_key.{n}")) for n in names])
    return rows.alias("_row").join(keys.alias("_key"), same, "left_anti" if absent else "left_semi")


def _hashes(rows: DataFrame, names: list[str]) -> DataFrame:
    checkpoint_root(rows.sparkSession)
    return rows.select(F.xxhash64(*names).alias("_hash"))


def with_hash(rows: DataFrame, hashes: DataFrame, names: list[str], absent: bool = False) -> DataFrame:
    """The rows whose key hash occurs in ``hashes`` or, with ``absent``, doesn't."""
    return rows.join(F.broadcast(hashes), F.xxhash64(*names) == F.col("_hash"), "left_anti" if absent else "left_semi")


def repeated_hashes(rows: DataFrame, names: list[str]) -> DataFrame | None:
    """Hashes of all keys that several rows have, for ``with_hash``; None if they are too
    many. Only hashes are shuffled."""
    found = _hashes(rows, names).groupBy("_hash").count().filter("count > 1").select("_hash").checkpoint()
    return found if is_small(found, MAX_HASHES) else None


def sharing_keys(rows: DataFrame, others: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables without rows whose key the other one lacks, but for a few with the same
    hash. When most keys are shared, both come back whole. Only hashes are shuffled."""
    sides = _hashes(rows, names).withColumn("side", F.lit(1)).unionByName(_hashes(others, names).withColumn("side", F.lit(2)))
    shared = sides.groupBy("_hash").agg(F.bit_or("side").alias("sides")).filter("sides = 3").select("_hash").checkpoint()
    if not is_small(shared, MAX_HASHES):
        return rows, others
    return with_hash(rows, shared, names), with_hash(others, shared, names)
