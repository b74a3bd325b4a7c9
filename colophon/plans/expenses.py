"""Operating expenses typed as text: consecutive monthly amounts in parentheses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.sources.tables import MONEY


def operating_expenses(series: DataFrame) -> DataFrame:
    """One amount per cost centre and month; the k-th group is start_month + k months.

    Inside a group whitespace is ignored, '.' separates thousands and ','
    decimals: '(1.234, 50)' is 1234.50. Amounts stay positive.
    """
    groups = F.regexp_extract_all(F.col("amounts"), F.lit(r"\(([^)]*)\)"), 1)
    exploded = series.select("cost_center", "start_month", F.posexplode(groups).alias("k", "text"))
    digits = F.translate(F.regexp_replace("text", r"\s+", ""), ".", "")
    amount = F.replace(digits, F.lit(","), F.lit(".")).try_cast(MONEY)
    return exploded.select("cost_center", F.add_months("start_month", F.col("k")).alias("month"),
                           amount.alias("amount"))
