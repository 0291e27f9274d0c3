"""Business rules for price direction, market cap bands and data quality checks.

Labels are defined as SQL strings so that views and DataFrame jobs share one definition.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Minimum market cap in USD for each band. Lower or null values fall into `SMALLEST_BAND`.
MARKET_CAP_BANDS = {"MEGA CAP": 1e11, "LARGE CAP": 1e10, "MID CAP": 1e9}
SMALLEST_BAND = "SMALL CAP"


def price_status_sql(change_col: str) -> str:
    """Build SQL for the direction of a 24-hour change, which must not be NaN. Null is STABLE."""
    return f"CASE signum({change_col}) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'STABLE' END"


def market_cap_band_sql(cap_col: str) -> str:
    """Build SQL for the band of a market cap, which must not be NaN."""
    when_clauses = (
        f"WHEN {cap_col} >= {min_cap}D THEN '{band}'"
        for band, min_cap in MARKET_CAP_BANDS.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{SMALLEST_BAND}' END"


def price_status(change_col: str = "change_percent24_hr") -> Column:
    """Classify a price change as UP, DOWN or STABLE."""
    return expr(price_status_sql(change_col))


def market_cap_band(cap_col: str = "market_cap_usd") -> Column:
    """Classify a market cap as MEGA CAP, LARGE CAP, MID CAP or SMALL CAP."""
    return expr(market_cap_band_sql(cap_col))


def suspicious_value_rules() -> dict[str, Column]:
    """Return predicates that flag invalid values, keyed by rule name. Nulls violate no rule."""
    return {
        "price_not_positive": col("price_usd") <= 0,
        "rank_below_one": col("rank") < 1,
        "negative_supply": col("supply") < 0,
        "negative_market_cap": col("market_cap_usd") < 0,
        "negative_volume": col("volume_usd24_hr") < 0,
        "supply_above_max": col("supply") > col("max_supply"),
    }


def is_suspicious() -> Column:
    """Return whether a snapshot violates at least one data quality rule."""
    return reduce(or_, suspicious_value_rules().values())
