"""Altitude bands. Lower bounds are inclusive, and negative altitudes fall in the first band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic.functions.columns import ColumnOrName, as_column

# Band labels in ascending order, and the boundaries between them in feet.
BAND_LABELS = ("0-10k ft", "10-20k ft", "20-30k ft", "30k+ ft")
BAND_EDGES_FT = (10_000, 20_000, 30_000)

UNKNOWN_LABEL = "unknown"
UNKNOWN_ORDER = len(BAND_LABELS) + 1


def band_order(altitude_ft: ColumnOrName, unknown_apart: bool = False) -> Column:
    """Return the 1-based index of the altitude band.

    The Gold tables count a null or NaN altitude in the top band. Set `unknown_apart` to use a separate band instead.
    """
    feet = as_column(altitude_ft)
    cases = [
        F.when(feet < upper_bound, order)
        for order, upper_bound in enumerate(BAND_EDGES_FT, start=1)
    ]
    if unknown_apart:
        cases.append(F.when(feet.isNull() | F.isnan(feet), UNKNOWN_ORDER))
    return F.coalesce(*cases, F.lit(len(BAND_LABELS)))


def band_label(order: ColumnOrName) -> Column:
    return F.element_at(F.lit([*BAND_LABELS, UNKNOWN_LABEL]), as_column(order))


def altitude_band(altitude_ft: ColumnOrName, unknown_apart: bool = False) -> Column:
    """Return the label of the band assigned by `band_order`."""
    return band_label(band_order(altitude_ft, unknown_apart))
