import datetime as dt

from pyspark.sql import functions as F

from vigil.plans import check_index
from vigil.sources.warehouse import TABLES, Warehouse

DAY, LANDED = dt.date(2026, 3, 5), dt.datetime(2026, 3, 5, 12)


def history(spark, rows):
    """Cleaned checks with made-up ids, in the columns that the index takes."""
    digest = F.md5(F.col("id").cast("string"))
    return spark.range(rows).select(digest.alias("monitoring_id"), F.lit(LANDED).alias("landed_at"),
                                    F.lit("f").alias("source_file"), F.lit(DAY).alias("date"))


def rows_scanned(df):
    """Rows that left the table scan of a query, after running it."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().get("numOutputRows").get().value() for i in range(leaves.size()))


def test_a_small_batch_reads_a_small_part_of_the_ids(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    check_index.add(warehouse, history(spark, 400_000))
    known = history(spark, 20).select("monitoring_id")
    new = history(spark, 300).select(F.concat("monitoring_id", F.lit("-")).alias("monitoring_id"))
    assert check_index.stored_copies(warehouse, known.unionByName(new)).count() == 20
    assert rows_scanned(check_index.entries(warehouse, new)) < 20_000
    assert rows_scanned(check_index.entries(warehouse, known)) < 60_000


def test_first_landed_copy_counts_and_adding_again_changes_nothing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    ddl = "monitoring_id string, landed_at timestamp, source_file string, date date"
    later = spark.createDataFrame([("a", LANDED, "g", DAY), (None, LANDED, "f", DAY)], ddl)
    first = spark.createDataFrame([("a", LANDED, "f", dt.date(2026, 3, 4))], ddl)
    for copies in (later, first, later):
        check_index.add(warehouse, copies)
    found = check_index.stored_copies(warehouse, later.select("monitoring_id")).orderBy("_stored_id").collect()
    assert [tuple(r) for r in found] == [(None, LANDED, "f", DAY), ("a", LANDED, "f", dt.date(2026, 3, 4))]


def test_crowded_buckets_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(check_index, "FILES_PER_BUCKET", 2)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    for part in range(4):
        check_index.add(warehouse, history(spark, 100 + part))
    assert len(warehouse.read("check_ids").inputFiles()) <= 2 * check_index.BUCKETS
    assert check_index.stored_copies(warehouse, history(spark, 200).select("monitoring_id")).count() == 103


def test_large_batches_are_joined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(check_index, "PUSHED_IDS", 5)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    check_index.add(warehouse, history(spark, 50))
    assert check_index.stored_copies(warehouse, history(spark, 80).select("monitoring_id")).count() == 50


def test_unwritten_tables_are_empty_and_typed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    for name, spec in TABLES.items():
        table = warehouse.read(name)
        assert table.count() == 0 and set(spec.key) <= set(table.columns), name
