"""Conversions from the feed's SI units to dashboard display units, rounded half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic.functions.columns import ColumnOrName, as_column

# Conversion factors.
FEET_PER_METRE = 3.28084
KMH_PER_METRE_PER_SECOND = 3.6


def altitude_ft(metres: ColumnOrName) -> Column:
    """Convert metres to the nearest whole foot, as a double."""
    return fast_round(as_column(metres) * FEET_PER_METRE, 0)


def velocity_kmh(metres_per_second: ColumnOrName) -> Column:
    """Convert m/s to km/h, rounded to one decimal place."""
    return fast_round(as_column(metres_per_second) * KMH_PER_METRE_PER_SECOND, 1)


def fast_round(value: Column, digits: int) -> Column:
    """Round like `F.round`, using its slow decimal string conversion only for near-ties and extreme values."""
    scaled = value * 10**digits
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero turns -0.0 into 0.0.
    return F.when(use_fast_path, nearest / 10**digits + 0.0).otherwise(
        F.round(value, digits)
    )
