"""Fixed-point sums, differences and means, independent of row order and floating-point error.

The values 1.00 and 1.01 must average to 1.01 regardless of partitioning, and 1.0049996 must round
down. Each value is therefore parsed into three integers that sum exactly: its ``whole`` part, the
first nine decimal places (``nanos``) and the next nine (``attos``). Further digits are ignored.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    instr,
    lit,
    octet_length,
    pmod,
    rint,
    rpad,
    signum,
    struct,
    substring,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

EXACT_TYPE = "struct<whole: double, nanos: bigint, attos: bigint>"
MAX_DECIMAL_PLACES = 6

_EXACT_FIELDS = ("whole", "nanos", "attos")
_DIGITS, _BILLION = 9, 1_000_000_000


def parse_exact(text: Column) -> Column:
    """Parse ``numeric_text`` into an ``EXACT_TYPE`` struct; ``whole`` is null for null input."""
    # Nearly all values have at most eight characters, hence six decimal places, which round-trip
    # through a double. Longer values need string parsing, which is many times more expensive.
    is_long = octet_length(text) > 8
    value = when(is_long, substring_index(text, ".", 1)).otherwise(text).cast("double")
    micros = rint((value - rint(value)) * 1e6).try_cast("long")
    point_pos = instr(text, ".")
    sign = when(text.startswith("-"), -1).otherwise(1)

    def parse_decimals(offset: int) -> Column:
        digits = rpad(substring(text, point_pos + (offset + 1), _DIGITS), _DIGITS, "0")
        return when(is_long & (point_pos > 0), sign * digits.cast("long")).otherwise(0)

    return _build_exact_struct(
        rint(value), micros * 1000 + parse_decimals(0), parse_decimals(_DIGITS)
    )


def exact_sum(number: Column, window: WindowSpec | None = None) -> Column:
    """Sum exact numbers, which may be partial sums, as an aggregate or over ``window``."""
    sums = (F.sum(number[field]) for field in _EXACT_FIELDS)
    return _build_exact_struct(
        *(total if window is None else total.over(window) for total in sums)
    )


def weighted_sum(*terms: tuple[Column, Column | int]) -> Column:
    """Sum exact numbers multiplied by integer weights, treating null numbers as zero."""
    return _build_exact_struct(
        *(
            sum(zeroifnull(number[field]) * weight for number, weight in terms)
            for field in _EXACT_FIELDS
        )
    )


def normalize_carries(number: Column) -> Column:
    """Propagate carries between fields so that exact numbers sort by value."""
    attos = pmod(number["attos"], _BILLION)
    total_nanos = number["nanos"] + call_function(
        "div", number["attos"] - attos, lit(_BILLION)
    )
    nanos = pmod(total_nanos, _BILLION)
    return _build_exact_struct(
        number["whole"] + (total_nanos - nanos) / _BILLION, nanos, attos
    )


def as_double(number: Column, divisor: Column | int = 1) -> Column:
    """Return an exact number divided by ``divisor`` as a double. Equal values give equal doubles."""
    value = number["whole"].try_cast("decimal(19,0)") + _fractional_part(number)
    # On overflow, fall back to the whole part: a 20-digit double cannot hold the fraction anyway.
    quotients = (try_divide(total, lit(divisor)) for total in (value, number["whole"]))
    return coalesce(*(quotient.cast("double") for quotient in quotients))


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Divide an exact ``total`` by ``count``, rounding half away from zero; null for no values."""
    if not 0 <= scale <= MAX_DECIMAL_PLACES:
        raise ValueError(
            f"means are rounded to between 0 and {MAX_DECIMAL_PLACES} places"
        )
    # Only complete half-units of the last decimal place affect rounding, so truncate the rest.
    scale_factor = 2 * 10**scale
    fraction = _fractional_part(total) * scale_factor
    floored = total["whole"] * scale_factor + floor(fraction).cast("double")
    half_units = floored + ((floored < 0) & (fraction % 1 != 0)).cast("int")
    return _round_half_away_from_zero(half_units, count) / 10**scale


def exact_mean(text: Column, scale: int = 2) -> Column:
    """Aggregate ``numeric_text`` values into a rounded mean, or null if there are none."""
    return rounded_mean(exact_sum(parse_exact(text)), F.count(text), scale)


def exceeds_by(text: Column, other: Column, margin: float) -> Column:
    """Check whether one ``numeric_text`` value exceeds another by more than ``margin``."""
    approx_diff = text.cast("double") - other.cast("double")
    exact_diff = text.try_cast("decimal(37,18)") - other.try_cast("decimal(37,18)")
    # The double comparison filters out nearly all pairs and is the fallback on decimal overflow.
    exceeds_margin = coalesce(
        exact_diff > lit(Decimal(str(margin))), approx_diff > margin
    )
    return (approx_diff > margin - 1) & exceeds_margin


def to_hundredths(value: Column) -> Column:
    """Convert ``value`` to a whole number of hundredths, which is lossless for daily means."""
    return rint(value * 100)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero to two decimal places."""
    return _round_half_away_from_zero(numerator * 200, denominator) / 100


def _build_exact_struct(*fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in zip(_EXACT_FIELDS, fields)))


def _fractional_part(number: Column) -> Column:
    def scale_field(field: str, unit: str) -> Column:
        # With higher precision, Spark would reduce the scale in later arithmetic and lose digits.
        return (number[field].cast("decimal(19,0)") * lit(Decimal(unit))).cast(
            "decimal(28,18)"
        )

    return scale_field("nanos", "1E-9") + scale_field("attos", "1E-18")


def _round_half_away_from_zero(half_units: Column, count: Column) -> Column:
    """Return ``half_units / 2 / count``, rounded half away from zero."""
    magnitude = try_divide(F.abs(half_units) + count, count * 2)
    # Adding zero normalizes -0.0 to 0.0.
    return signum(half_units) * (magnitude - magnitude % 1) + 0.0
