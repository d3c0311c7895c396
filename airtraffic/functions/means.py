"""Order-independent means that support incremental updates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic.schemas import Columns

# With integer parts of up to 23 digits, summing ten trillion rows cannot overflow a decimal.
INTEGER_DIGITS = 23
FRACTION_TYPE = "decimal(38,22)"

_PARTIAL_AGG_TYPES = {
    "count": "bigint",
    "whole": "decimal(38,0)",
    "fraction": FRACTION_TYPE,
    "overflow": "double",
    "above_all": "bigint",
    "below_all": "bigint",
}


@dataclass(frozen=True)
class ExactMean:
    """The mean of `column`, rounded half away from zero to `digits` decimal places.

    Floating-point sums depend on row order, which can change how a tie is rounded. Each value is therefore converted
    to its shortest decimal representation, and its integer and fractional parts are summed as separate decimals.
    Infinities are counted, with NaN counting as both +inf and -inf, so every partial aggregate is a plain sum that
    supports adding and retracting rows. Only outliers too large for a decimal are summed as doubles; at that
    magnitude, fractional precision is lost anyway.
    """

    column: str
    digits: int

    @property
    def part_columns(self) -> Columns:
        return {
            f"{self.column}_{agg_name}": data_type
            for agg_name, data_type in _PARTIAL_AGG_TYPES.items()
        }

    def parts(self, sign_col: str | None = None) -> list[Column]:
        """Return the partial aggregates for `part_columns`. A row with -1 in `sign_col` retracts an earlier row."""
        value_col, weight = self.column, sign_col or 1
        signed_value = f"({value_col} * {weight})"
        integer_part = f"try_cast({signed_value} - {signed_value} % 1 AS decimal({INTEGER_DIGITS}))"
        terms = {
            "count": f"IF({value_col} IS NOT NULL, {weight}, 0)",
            "whole": integer_part,
            "fraction": f"IF({value_col} % 1 != 0, try_cast({signed_value} AS {FRACTION_TYPE}) % 1, NULL)",
            "overflow": f"IF({integer_part} IS NULL AND abs({value_col}) < double('inf'), {signed_value}, 0)",
            "above_all": f"IF(isnan({value_col}) OR {value_col} = double('inf'), {weight}, 0)",
            "below_all": f"IF(isnan({value_col}) OR {value_col} = double('-inf'), {weight}, 0)",
        }
        return [
            F.expr(f"coalesce(sum(CAST({terms[agg_name]} AS {data_type})), 0)").alias(
                f"{value_col}_{agg_name}"
            )
            for agg_name, data_type in _PARTIAL_AGG_TYPES.items()
        ]

    def result(self) -> Column:
        """Return the mean computed from `part_columns`, or null if there are no values."""
        count, integer_sum, fraction_sum, overflow_sum, pos_inf_count, neg_inf_count = (
            self.part_columns
        )
        # Rounding only needs the sum as an integer number of half steps, which avoids inexact division.
        half_step_scale = 2 * 10**self.digits
        sign = f"IF({integer_sum} + floor({fraction_sum}) < 0, -1, 1)"
        scaled_fraction = f"CAST({fraction_sum} AS decimal(35,22)) * {half_step_scale}"
        half_steps = f"abs({integer_sum} * {half_step_scale} + IF({sign} < 0, ceil({scaled_fraction}), floor({scaled_fraction})))"
        scaled_abs_mean = f"({half_steps} + {count} - ({half_steps} + {count}) % (2 * {count})) / (2 * {count})"
        return F.expr(f"""
            CASE WHEN {count} = 0 THEN NULL
                 WHEN {pos_inf_count} > 0 AND {neg_inf_count} > 0 THEN double('nan')
                 WHEN {pos_inf_count} > 0 THEN double('inf')
                 WHEN {neg_inf_count} > 0 THEN double('-inf')
                 WHEN {overflow_sum} != 0 THEN ({overflow_sum} + {integer_sum}) / {count}
                 ELSE double({scaled_abs_mean} * decimal({sign})) / {10**self.digits}
            END
            """)
