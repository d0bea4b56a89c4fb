"""Bounded edit distance between two strings, using only built-in Spark functions.

An alignment within the edit limit must stay inside a diagonal band of the dynamic programming
matrix. One column of that band fits in an integer bit vector, so each character costs a few bitwise
operations regardless of string length. See Hyyro, "A Bit-Vector Algorithm for Computing Levenshtein
and Damerau Edit Distances", Nordic Journal of Computing 10, 2003.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.llm.corpus import let

# The band and its carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bounded_levenshtein(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``."""

    def compute_distance(pair: Column) -> Column:
        code_points = F.transform(pair, _code_points)
        return let(
            code_points,
            lambda arrays: _banded_distance(arrays[0], arrays[1], max_edits),
        )

    # Common prefixes and suffixes do not affect the distance, and neither does reversing both
    # strings, so the suffix is stripped as a prefix of the reversed pair.
    without_prefix = let(F.array(left, right), _strip_common_prefix)
    trimmed = let(
        F.transform(without_prefix, lambda text: F.reverse(text)), _strip_common_prefix
    )
    within_length_bound = F.abs(F.length(left) - F.length(right)) <= max_edits
    return F.least(
        F.when(within_length_bound, compute_distance(trimmed)), F.lit(max_edits + 1)
    )


def letter_parity_mask(text: Column) -> Column:
    """Return a 64-bit mask of character count parities. One edit flips at most two bits."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        _code_points(text),
        zero,
        lambda acc, code_point: acc.bitwiseXOR(
            F.call_function("shiftleft", zero + 1, code_point)
        ),
    )


def _code_points(text: Column) -> Column:
    code_points = F.transform(F.split(text, ""), lambda char: F.ascii(char))
    return F.when(text != "", code_points).otherwise(F.array())


def _strip_common_prefix(pair: Column) -> Column:
    """Find the common prefix of two strings by binary search and remove it from both."""
    min_length = F.least(F.length(pair[0]), F.length(pair[1]))
    exponents = F.sequence(F.length(F.bin(min_length)) - 1, F.lit(0), F.lit(-1))

    def strip_if_equal(remaining: Column, exponent: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), exponent)
        stripped = F.array(
            F.substr(remaining[0], step + 1), F.substr(remaining[1], step + 1)
        )
        prefixes_match = F.substring(remaining[0], 1, step) == F.substring(
            remaining[1], 1, step
        )
        return F.when(prefixes_match, stripped).otherwise(remaining)

    return F.aggregate(exponents, pair, strip_if_equal)


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Return the exact edit distance if it is at most ``max_edits``, else some larger value.

    In matrix column j, bit t represents row j - max_edits + t. ``rises`` and ``falls`` mark cells
    whose vertical delta is +1 or -1 (VP and VN in the paper), and ``diag_zero`` marks cells equal to
    their upper-left neighbour (D0). ``distance`` tracks the diagonal that ends in the last cell.
    """

    def bitmask(value: int) -> Column:
        return F.lit(value).cast("bigint")

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def make_state(rises: Column, falls: Column, distance: Column) -> Column:
        return F.struct(
            rises.alias("rises"), falls.alias("falls"), distance.alias("distance")
        )

    band_mask = bitmask(2 ** (2 * max_edits + 1) - 1)
    above_first_row = bitmask(2**max_edits - 1)
    length_diff = F.size(row_chars) - F.size(col_chars)

    def compute_diag_zero(prev: Column, matches: Column) -> Column:
        carried = (matches.bitwiseAND(prev.rises) + prev.rises).bitwiseXOR(prev.rises)
        return carried.bitwiseOR(matches).bitwiseOR(prev.falls).bitwiseAND(band_mask)

    def advance_state(prev: Column, diag_zero: Column) -> Column:
        horizontal_pos = prev.falls.bitwiseOR(bitwise_nor(diag_zero, prev.rises))
        shifted_diag = F.shiftright(diag_zero, 1)
        return make_state(
            diag_zero.bitwiseAND(prev.rises).bitwiseOR(
                bitwise_nor(shifted_diag, horizontal_pos)
            ),
            shifted_diag.bitwiseAND(horizontal_pos),
            prev.distance + 1 - F.bit_get(diag_zero, length_diff + max_edits),
        )

    def process_column(prev: Column, col_idx: Column) -> Column:
        char = col_chars[col_idx]
        matches = sum(
            F.when(
                F.get(row_chars, col_idx + (bit - max_edits)) == char, bitmask(2**bit)
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )
        diag_zero = let(matches, lambda mask: compute_diag_zero(prev, mask))
        next_state = let(diag_zero, lambda mask: advance_state(prev, mask))
        return F.when(prev.distance > max_edits, prev).otherwise(next_state)

    initial = make_state(
        band_mask.bitwiseXOR(above_first_row), above_first_row, F.abs(length_diff)
    )
    return F.aggregate(
        F.transform(col_chars, lambda _, idx: idx), initial, process_column
    ).distance
