"""Archive of landing files: many small files in few large ones, by month of landing.

Every file is kept with its name, landing time and body, so that a month can be read
again later exactly like the files themselves (``read_files`` gives the same columns as
the landing readers). What a file holds is counted once, when it is archived; the
inventory reads those counts and no body.

One run at a time may add files. A run that is cut off adds nothing, or all of its files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.keys import with_keys
from vigil.functions.timestamps import utc_date
from vigil.sources.landing import with_records

SCHEMA = (
    "file_name string, landed_at timestamp, body string, body_sha256 string, body_bytes bigint, "
    "rejected boolean, records bigint, year int, month int"
)
# A file that lands again with another body or at another time is another file.
KEY = ["file_name", "landed_at", "body_sha256"]
MONTH = ["year", "month"]


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with all its columns; before the first file it is empty."""
    try:
        return spark.read.schema(SCHEMA).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def read_files(spark: SparkSession, folder: str, year: int, month: int) -> DataFrame:
    """The landing files of one month as they landed: file_name, landed_at and body."""
    stored = read_archive(spark, folder).filter((F.col("year") == year) & (F.col("month") == month))
    return stored.select("file_name", "landed_at", "body")


def _identified(files: DataFrame) -> DataFrame:
    day = utc_date(F.col("landed_at"))
    return files.select(
        "file_name", "landed_at", "body", F.sha2("body", 256).alias("body_sha256"),
        F.year(day).alias("year"), F.month(day).alias("month"))


def _same_months(stored: DataFrame, files: DataFrame) -> DataFrame:
    """The part of the archive that can hold ``files``: other months aren't read."""
    months = [tuple(row) for row in files.select(*MONTH).distinct().collect()]
    of_files = F.lit(False)
    for year, month in months:
        of_files = of_files | (F.col("year").eqNullSafe(year) & F.col("month").eqNullSafe(month))
    return stored.filter(of_files)


def add_files(files: DataFrame, folder: str) -> None:
    """Add the landing files (file_name, landed_at, body) that the archive lacks, broken
    and empty ones too. Archived files stay as they are."""
    landed = _identified(files)
    stored = _same_months(read_archive(files.sparkSession, folder), landed)
    new = with_keys(landed.dropDuplicates(KEY), stored.select(*KEY), KEY, absent=True)
    counted = with_records(new).select(
        "file_name", "landed_at", "body", "body_sha256",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("body_bytes"),
        F.col("records").isNull().alias("rejected"),
        F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("records"),
        *MONTH,
    )
    # Gathers the files of a month, and splits a month that is too large for one task.
    counted.hint("rebalance", *MONTH).write.mode("append").partitionBy(*MONTH).parquet(folder)


def not_archived(files: DataFrame, folder: str) -> DataFrame:
    """The ``files`` whose name, landing time and body the archive can't give back."""
    landed = _identified(files)
    stored = _same_months(read_archive(files.sparkSession, folder), landed)
    # The digest is taken of the stored body, not read.
    held = stored.select("file_name", "landed_at", F.sha2("body", 256).alias("body_sha256"))
    return with_keys(landed, held, KEY, absent=True).select("file_name", "landed_at")


def require_archived(files: DataFrame, folder: str) -> None:
    """Raise an error unless the archive holds all ``files``; until then they should stay
    in the landing folder."""
    missing = not_archived(files, folder).first()
    if missing:
        raise RuntimeError(f"the archive lacks landing files, such as {missing['file_name']}")


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files, broken files, records and bytes of every archived month."""
    return read_archive(spark, folder).groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected_files"),
        F.sum("records").alias("records"),
        F.sum("body_bytes").alias("body_bytes"),
    )
