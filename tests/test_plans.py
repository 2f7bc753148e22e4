"""Physical-plan shapes that keep the jobs safe when one key holds a large
share of all rows."""

import contextlib
import io

from vigil import schemas as S
from vigil.operators.cleaning import clean_checks, duplicate_checks
from vigil.operators.metrics import daily_metrics

AS_OF = "2026-05-01T00:00:00Z"


def physical(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _raw(spark):
    return spark.createDataFrame([], S.CHECK_LOG_SCHEMA)


def test_daily_rollup_aggregates_partially_before_its_shuffle(spark):
    cleaned = spark.createDataFrame([], S.CLEANED_SCHEMA)
    plan = physical(daily_metrics(cleaned))
    assert "partial_count" in plan and "partial_sum" in plan
    assert plan.index("Exchange hashpartitioning(api_name") < plan.rindex("partial_count")


def test_first_copy_selection_aggregates_partially(spark):
    plan = physical(clean_checks(_raw(spark), AS_OF))
    assert "partial_min_by" in plan
    assert plan.index("Exchange hashpartitioning(monitoring_id") < plan.rindex("partial_min_by")


def test_distinct_counts_shuffle_on_id_and_value(spark):
    plan = physical(duplicate_checks(_raw(spark)))
    assert "Expand" in plan and "Exchange hashpartitioning(monitoring_id" in plan


def test_copies_are_typed_before_they_are_shuffled(spark):
    plan = physical(clean_checks(_raw(spark), AS_OF))
    assert plan.index("Exchange hashpartitioning(monitoring_id") < plan.index("gettimestamp")


def test_checks_that_arrived_once_are_not_shuffled(spark):
    plan = physical(clean_checks(_raw(spark), AS_OF))
    single = plan[plan.index("LeftAnti"):]
    assert "gettimestamp" in plan[:plan.index("LeftAnti")] and "Exchange hashpartitioning" not in single
