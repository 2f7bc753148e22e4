"""Cleaning of raw check records, and audits of what arrived.

The cleaning rules:
  * one row per monitoring_id (exact text): among its copies the one that
    landed first wins, ties by the smaller landing file name;
  * the check time is parsed from its many spellings (see
    ``vigil.functions.timestamps``); missing or unreadable times become
    ``as_of`` so that a run is repeatable;
  * a NaN latency becomes NULL;
  * a failed check (flag 0) without message gets a default error text; a NULL
    flag gets no text and then becomes 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.keys import repeated_hashes, with_hash
from vigil.functions.timestamps import as_of_literal, parse_check_timestamp, utc_date

LANDING_ORDER = ("landed_at", "source_file")


def earliest_copy(
    raw: DataFrame, order: Sequence[str] = LANDING_ORDER, key: str = "monitoring_id", columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the copy that is first by ``order``, with all or the given
    ``columns``.

    Written as an aggregation (``min_by``) rather than a sort of each key's
    copies, so every map task collapses its copies of a key before the
    shuffle: a key that holds a large share of all rows still sends one row
    per task, not all of its copies, to a single reducer.
    """
    payload = [c for c in columns or raw.columns if c != key]
    chosen = raw.groupBy(key).agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_copy"))
    return chosen.select(key, *[F.col(f"_copy.{c}").alias(c) for c in payload])


def normalize_checks(raw: DataFrame, as_of: dt.datetime | str, lineage: bool = False) -> DataFrame:
    """Apply the per-row cleaning rules to raw checks.

    With ``lineage`` the result also carries ``landed_at``, ``source_file``,
    ``timestamp_filled`` (time replaced by ``as_of``) and the UTC ``date``.
    """
    parsed = parse_check_timestamp(F.col("timestamp"))
    flag = F.col("availability_flag")
    message = F.col("error_message")
    columns = [
        F.col("monitoring_id"),
        F.col("api_name"),
        F.coalesce(parsed, as_of_literal(as_of)).alias("timestamp"),
        F.col("status_code"),
        F.when(F.isnan("response_time_ms"), F.lit(None).cast("double"))
        .otherwise(F.col("response_time_ms"))
        .alias("response_time_ms"),
        F.col("response_size_bytes"),
        F.coalesce(flag, F.lit(0)).cast("int").alias("availability_flag"),
        F.when((flag == 0) & (message.isNull() | (message == "")), F.lit(S.DEFAULT_ERROR_MESSAGE))
        .otherwise(message)
        .alias("error_message"),
    ]
    if lineage:
        columns += [F.col("landed_at"), F.col("source_file"), parsed.isNull().alias("timestamp_filled")]
    cleaned = raw.select(*columns)
    if lineage:
        cleaned = cleaned.withColumn("date", utc_date(F.col("timestamp")))
    return cleaned


def clean_checks(raw: DataFrame, as_of: dt.datetime | str, lineage: bool = False) -> DataFrame:
    """Cleaned checks: one row per monitoring_id, typed and filled.

    Most checks arrive once. A first pass over the ids alone tells which may have copies,
    and only these are shuffled to choose one. They are typed before they are compared, so
    that no raw time text is shuffled."""
    key = ["monitoring_id"]
    columns = None if lineage else S.CHECK_COLUMNS
    repeated = repeated_hashes(raw, key)
    copies = raw if repeated is None else with_hash(raw, repeated, key)
    cleaned = earliest_copy(normalize_checks(copies, as_of, lineage=True).drop("date"), columns=columns)
    if repeated is not None:
        single = normalize_checks(with_hash(raw, repeated, key, absent=True), as_of, lineage=True)
        cleaned = cleaned.unionByName(single.select(*cleaned.columns))
    return cleaned.withColumn("date", utc_date(F.col("timestamp"))) if lineage else cleaned


def timestamp_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct raw time text, how it parses (NULL when rejected) and how
    many rows carry it. Parsing runs once per distinct text, after the
    aggregation."""
    counted = raw.groupBy(F.col("timestamp").alias("timestamp_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("timestamp_text", parse_check_timestamp(F.col("timestamp_text")).alias("parsed"), "rows")


def duplicate_checks(raw: DataFrame) -> DataFrame:
    """Check ids that arrived more than once: copies, distinct landing files,
    distinct payloads (NULL equals NULL, NaN equals NaN) and first and last
    landing time.

    Distinct counts are planned by Spark as partial aggregations on
    (id, value) before any shuffle, so a heavily repeated id does not end up
    as one large group in one task. Payloads are compared by their digest, so
    that no error text is shuffled.
    """
    fields = F.struct(*[c for c in S.CHECK_COLUMNS if c != "monitoring_id"])
    payload = F.unhex(F.md5(F.to_json(fields, {"ignoreNullFields": "false"})))
    return (
        raw.groupBy("monitoring_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(payload).alias("payloads"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("copies") > 1)
    )
