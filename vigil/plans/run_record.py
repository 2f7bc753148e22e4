"""Record of batch runs: which stages a run has finished, and on which input.

A stage stands when the last run that began it also finished it, on the same input. A
run that resumes leaves out the stages at its beginning that stand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.sources.warehouse import Warehouse


def table_digest(table: DataFrame, columns: Sequence[str]) -> str:
    """Digest of a table's rows in any order, from one pass over ``columns``."""
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    found = table.agg(F.count(F.lit(1)), F.bit_xor(row_hash), F.sum(F.pmod(row_hash, F.lit(2**31 - 1)))).first()
    return "-".join(str(value) for value in found)


def input_version(check_log: DataFrame, monitor_config: DataFrame, api_catalog: DataFrame, *parameters: object) -> str:
    """Names the input of a run. Check rows with the same id and landing file are
    copies, so the other columns needn't be read."""
    parts = [table_digest(check_log, ["monitoring_id", "source_file", "landed_at"])]
    parts += [table_digest(table, table.columns) for table in (monitor_config, api_catalog)]
    return "/".join([*parts, *map(str, parameters)])


def standing(warehouse: Warehouse, stages: Sequence[str], version: str) -> list[str]:
    """The first of ``stages`` that needn't be repeated on this input."""
    last: dict[str, tuple] = {}
    for row in warehouse.read("run_stages").orderBy("run").collect():
        last[row["stage"]] = (row["input"], row["rows"])
    done: list[str] = []
    for stage in stages:
        found, rows = last.get(stage, (None, None))
        if found != version or rows is None:
            break
        # Checks that a refresh has added since are no part of the input.
        if stage == "clean" and warehouse.read("cleaned_checks").count() != rows:
            break
        done.append(stage)
    return done


def note(warehouse: Warehouse, run: int, stages: Sequence[str], version: str, rows: int | None = None) -> None:
    """Note stages as begun or, with the ``rows`` that their output holds, as finished."""
    table = [(run, stage, version, rows) for stage in stages]
    warehouse.upsert("run_stages", warehouse.spark.createDataFrame(table, "run int, stage string, input string, rows bigint").coalesce(1))


def next_run(warehouse: Warehouse) -> int:
    return (warehouse.read("run_stages").agg(F.max("run")).first()[0] or 0) + 1


def finished_stages(warehouse: Warehouse) -> DataFrame:
    """run, stage and rows of every stage that was finished."""
    return warehouse.read("run_stages").filter("rows is not null").select("run", "stage", "rows")
