"""Display text for numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_label(value: Column, decimals: int, suffix: str = "") -> Column:
    """``value`` printed with a fixed number of decimals, then ``suffix``."""
    return F.format_string(f"%.{decimals}f{suffix.replace('%', '%%')}", value)
