"""Deterministic monetary sums, independent of partitioning and row order.

Amounts are doubles, so the last digits of a plain ``sum`` depend on summation order. That is
enough to break a tie, or to turn zero revenue into 1e-13 and make its margin meaningless. Casting
every row to decimal fixes this, but is about ten times slower and overflows on extreme values.
Instead, each amount is split into whole units and billionths. Both parts are integers, which
doubles sum exactly up to 2**53. Beyond that, precision is no worse than a plain sum.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

BILLION = 1_000_000_000

# The smallest amount that rounds to a cent.
HALF_CENT = 0.005

# Totals that match to this many decimal places are ranked as ties.
RANK_DECIMALS = 6

# Millions of amounts this large can be summed in billionths without decimal overflow.
MAX_WEIGHT_AMOUNT = 1e18


def _split_amount(amount: Column | str) -> tuple[Column, Column]:
    amount = F.col(amount) if isinstance(amount, str) else amount
    units = F.rint(amount)
    return units, F.rint((amount - units) * BILLION)


def exact_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts of a group or window; null if there are none."""
    units, billionths = (F.sum(part) for part in _split_amount(amount))
    if over is not None:
        units = units.over(over)
        billionths = billionths.over(over)
    carry = F.rint(billionths / BILLION)
    return units + carry + (billionths - carry * BILLION) / BILLION


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts of a group or window; 0 if there are none."""
    return F.coalesce(exact_sum(amount, over), F.lit(0.0))


def to_fixed_point_weight(amount: str) -> Column:
    """Convert a positive amount to integer billionths, for exact arithmetic at boundaries.

    An amount above :data:`MAX_WEIGHT_AMOUNT` fails the job.
    """
    units, billionths = _split_amount(amount)
    weight = F.greatest(
        units.cast("decimal(26,0)") * BILLION + billionths.cast("int"), F.lit(1)
    )
    overflow_error = F.raise_error(
        F.format_string(f"{amount} of %s is too large to weigh", amount)
    )
    return F.when(F.col(amount) > MAX_WEIGHT_AMOUNT, overflow_error).otherwise(weight)
