"""Parse numeric strings and handle non-finite values."""

from floodsift.functions.sql import literal
from floodsift.functions.text import WHITE_SPACE

_PADDING = f"{WHITE_SPACE}*+"
_NUMBER = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?))"
)
_NOT_A_NUMBER = r"[+-]?(?i:nan)"
_INTEGER = r"[+-]?[0-9]++"


def _padded_pattern(pattern: str) -> str:
    return literal(rf"^{_PADDING}({pattern}){_PADDING}\z")


def parse_number(text: str) -> str:
    """Parse a string as DOUBLE, including NaN and infinities, or return null if invalid.

    Stricter than a cast, which also accepts Java literals such as ``7d`` and ``0x1p3``.
    """
    return f"""CASE
        WHEN {text} RLIKE {literal(rf"^{_NUMBER}\z")} THEN double({text})
        WHEN {text} RLIKE {_padded_pattern(_NUMBER)} THEN double(regexp_extract({text}, {_padded_pattern(_NUMBER)}))
        WHEN {text} RLIKE {_padded_pattern(_NOT_A_NUMBER)} THEN double('NaN')
    END"""


def is_integer_text(text: str) -> str:
    """Check whether the trimmed string consists of digits with an optional sign."""
    return f"({text} RLIKE {_padded_pattern(_INTEGER)})"


def is_missing_text(text: str) -> str:
    """Check whether the trimmed string is empty or ``NaN`` (case-insensitive)."""
    return f"({text} RLIKE {_padded_pattern('(?i:nan)?')})"


def is_finite(value: str) -> str:
    """Check whether the value is finite, propagating null. NaN is false because Spark orders it above infinity."""
    return f"(abs({value}) < double('inf'))"


def all_finite(values: str) -> str:
    """Check that an array contains no null, NaN or infinity."""
    return f"(arrays_overlap({values}, array(double('nan'), double('inf'), double('-inf'))) IS FALSE)"


def finite_or(value: str, fallback: float | None) -> str:
    """Return the value if it is finite, otherwise the fallback."""
    return f"if({is_finite(value)}, {value}, {literal(fallback)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient as DOUBLE if the denominator is positive, otherwise 0."""
    return f"if(({denominator}) > 0, double({numerator}) / ({denominator}), 0D)"
