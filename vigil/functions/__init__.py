"""Column expressions shared by every job: rounding, exact means, KPI
formulas, timestamp parsing, surrogate keys, status classes and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from vigil.functions.keys import api_key, date_key, metric_key
from vigil.functions.labels import fixed_label
from vigil.functions.numeric import exact_mean, percentage, round2
from vigil.functions.status import health_status, is_available, is_successful
from vigil.functions.timestamps import as_of_date, as_of_literal, parse_check_timestamp, utc_date

__all__ = [
    "api_key",
    "as_of_date",
    "as_of_literal",
    "date_key",
    "exact_mean",
    "fixed_label",
    "health_status",
    "is_available",
    "is_successful",
    "metric_key",
    "parse_check_timestamp",
    "percentage",
    "round2",
    "utc_date",
]
