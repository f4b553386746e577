"""Strict, type-preserving JSON object parsing using only built-in functions.

``from_json`` alone cannot validate a payload: it ignores trailing text, parses ``"5"`` and ``5``
identically and cannot distinguish a null member from a missing one. Ambiguous values are therefore
first rewritten as *tagged* strings, so each member is parsed into a string that encodes its type:

=====================  ==========================================
missing                SQL null
number, boolean        as written: ``5``, ``true``
object, array          with its brackets
string                 prefixed with two colons: ``::5``
null, NaN, Infinity    wrapped in colons: ``:null:``, ``:NaN:``
=====================  ==========================================
"""

from collections.abc import Callable, Iterable

from floodsift.functions.numbers import parse_number
from floodsift.functions.sql import let, literal, quote_identifier

_SPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NAME = f'"{_STRING_CONTENT}"{_SPACE}:'
_BARE_VALUE = f"(null|NaN|-?Infinity)(?!{_SPACE}:)"
_NEXT_VALUE_TO_TAG = (
    rf'\G((?:[^"nNI-]++|{_NAME}|-(?!I))*+)(?:{_BARE_VALUE}|"({_STRING_CONTENT})")'
)
_NO_LIMIT_OPTIONS = ", ".join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxNumLen", "maxStringLen", "maxNestingDepth")
)
_STRICT_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage'"
_SENTINEL = "edge of text"


def _string_struct_type(names: Iterable[str]) -> str:
    return f"STRUCT<{', '.join(quote_identifier(name) + ': STRING' for name in names)}>"


def parse_object(text: str, names: Iterable[str]) -> str:
    """Parse the named members into a struct, or return null if the text is not exactly one JSON object.

    Unquoted ``NaN`` and ``Infinity`` are treated as numbers, and duplicate keys take the last value. The
    input is parsed inside an array, between two sentinels, which it cannot forge because they use untagged
    strings. Finding them at indexes 0 and 2 proves that the input neither escaped the array nor contained a
    second value. Spark may continue past a syntax error inside a member, but then flags the record as corrupt.
    """
    tagged = f"regexp_replace({text}, {literal(_NEXT_VALUE_TO_TAG)}, {literal('$1":$2:$3"')})"
    sentinel = f'{{"{_SENTINEL}": "reached"}}'
    prefix = literal(f'{{"items": [{sentinel}, ')
    suffix = literal(f", {sentinel}]}}")
    schema = literal(
        f"STRUCT<items: ARRAY<{_string_struct_type([_SENTINEL, *names])}>, damage: STRING>"
    )
    has_sentinels = " AND ".join(
        f"{member(f'get(wrapped.items, {index})', _SENTINEL)} = 'reached'"
        for index in (0, 2)
    )
    validated = let(
        f"if(wrapped.damage IS NULL AND {has_sentinels}, wrapped.items[1], NULL)",
        wrapped=f"from_json(concat({prefix}, {tagged}, {suffix}), {schema}, map({_STRICT_OPTIONS}, {_NO_LIMIT_OPTIONS}))",
    )
    return f"if(startswith({text}, '{{') OR {text} RLIKE {literal('^' + _SPACE + '[{]')}, {validated}, NULL)"


def parse_nested_object(value: str, names: Iterable[str]) -> str:
    """Parse the named members of a nested object into a struct, or return null if the value is not an object."""
    return f"if(startswith({value}, '{{'), from_json({value}, {literal(_string_struct_type(names))}, map({_NO_LIMIT_OPTIONS})), NULL)"


def member(struct: str, name: str) -> str:
    """Return one member of a parsed object."""
    return f"{struct}.{quote_identifier(name)}"


def get_members(struct: str, names: Iterable[str]) -> str:
    """Return the named members as an array."""
    return f"array({', '.join(member(struct, name) for name in names)})"


def member_count(value: str) -> str:
    """Count the distinct keys in a nested object."""
    return f"size(array_distinct(map_keys(from_json({value}, 'MAP<STRING, STRING>', map({_NO_LIMIT_OPTIONS})))))"


def is_absent_or_null(value: str) -> str:
    """Check whether the member is missing or JSON null."""
    return f"(coalesce({value}, ':null:') = ':null:')"


def as_string(value: str) -> str:
    """Return the member's value if it is a JSON string, otherwise null."""
    return f"if(startswith({value}, '::'), substring({value}, 3), NULL)"


def as_boolean(value: str) -> str:
    """Return the member's value if it is a JSON boolean, otherwise null."""
    return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"


def _has_numeric_prefix(min_value: str, max_value: str) -> str:
    return f"{min_value} >= '-' AND {max_value} < ':'"


def as_number(value: str) -> str:
    """Return the member's value if it is a JSON number, otherwise null. Spark renders overflow as ``"Infinity"``."""
    non_finite = f"""nullif(regexp_extract({value}, '^[:"]?(NaN|-?Infinity)'), '')"""
    return f"double(if({_has_numeric_prefix(value, value)}, {value}, {non_finite}))"


def coerce_to_number(value: str) -> str:
    """Convert a JSON number or numeric string to DOUBLE, returning null for anything else."""
    return f"if(startswith({value}, '::'), {parse_number(f'substring({value}, 3)')}, {as_number(value)})"


def as_numbers(values: str, convert: Callable[[str], str]) -> str:
    """Convert an array of members to DOUBLE, with one cast if all are plain numbers and element-wise otherwise."""
    all_numeric = _has_numeric_prefix(f"array_min({values})", f"array_max({values})")
    return f"if({all_numeric}, cast({values} AS ARRAY<DOUBLE>), transform({values}, item -> {convert('item')}))"
