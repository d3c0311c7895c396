"""Callsign normalization and parsing. The feed pads callsigns with spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic.functions.columns import ColumnOrName, as_column

# A three-letter operator code followed by the first digit of the flight number.
AIRLINE_CALLSIGN = "^[A-Za-z]{3}[0-9]"


def normalize_callsign(callsign: ColumnOrName) -> Column:
    """Trim spaces and convert empty strings to null. Case, tabs and inner spaces are preserved."""
    return F.nullif(F.trim(callsign), F.lit(""))


def operator_code(callsign: ColumnOrName) -> Column:
    """Return the uppercase three-letter operator code, or null if the callsign is not in airline format."""
    return F.when(
        as_column(callsign).rlike(AIRLINE_CALLSIGN),
        F.upper(F.substring(callsign, 1, 3)),
    )
