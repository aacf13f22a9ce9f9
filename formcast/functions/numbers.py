"""SQL arithmetic that returns null for undefined results and tolerates floating-point error."""

from formcast.functions.literals import literal

# Computed doubles within this tolerance are treated as equal.
DECIMALS = 9
TOLERANCE = literal(10.0**-DECIMALS)


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(f"100D * ({part})", total)


def flag(condition: str) -> str:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lo, hi = literal(low), literal(high)
    return f"CASE WHEN {value} < {lo} THEN {lo} WHEN {value} > {hi} THEN {hi} ELSE {value} END"


def zero_if_negligible(value: str) -> str:
    """Replace nulls and magnitudes below the tolerance with 0."""
    return f"IF(abs({value}) >= {TOLERANCE}, {value}, 0D)"


def exceeds(value: str, threshold: str) -> str:
    """Test whether ``value`` exceeds ``threshold`` beyond tolerance; false if either is null."""
    return f"coalesce(({value}) - ({threshold}) > {TOLERANCE}, false)"


def differs(left: str, right: str) -> str:
    """Test whether two values differ by more than the tolerance, or exactly one is null."""
    one_is_null = f"({left} IS NULL) != ({right} IS NULL)"
    return f"coalesce(abs({left} - {right}) > {TOLERANCE}, {one_is_null})"


def rounded_sort_key(value: str) -> str:
    """Return a sort key for ``value``, rounded so floating-point error does not break ties."""
    return f"rint(({value}) * {literal(10.0**DECIMALS)})"


def minmax_scale(value: str, low: str, high: str) -> str:
    """Scale ``value`` so ``low`` maps to 0 and ``high`` to 1; null if the bounds are equal."""
    return safe_divide(f"({value}) - ({low})", f"({high}) - ({low})")


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"
