"""Text cleaning and CSV field parsing."""

from collections.abc import Iterable

from floodsift.functions.sql import literal

WHITE_SPACE = r"\p{IsWhite_Space}"

_OUTER_SPACE = (
    rf"^{WHITE_SPACE}++|{WHITE_SPACE}(?<!{WHITE_SPACE}{{2}}){WHITE_SPACE}*+\z"
)
_QUOTED_PART = r'"((?:[^"]++|"")*+)"?'
_CELL_AFTER_COMMA = f",((?:{_QUOTED_PART})?+[^,]*+)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return f"regexp_replace({text}, {literal(_OUTER_SPACE)}, '')"


def contains_any(text: str, words: Iterable[str]) -> str:
    """Check whether the text contains any of the words, ignoring case. ``words`` must be lowercase."""
    return (
        "("
        + " OR ".join(f"contains(lower({text}), {literal(word)})" for word in words)
        + ")"
    )


def split_csv_line(line: str) -> str:
    """Split a CSV line into any number of fields, removing quoting but preserving whitespace.

    A field that starts with a double quote may contain commas and doubled quotes. An unterminated
    quoted field extends to the end of the line.
    """
    pattern = literal("^" + _QUOTED_PART)
    unquoted = f"""concat(replace(regexp_extract(cell, {pattern}), '""', '"'), regexp_replace(cell, {pattern}, ''))"""
    return f"""if(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat(',', {line}), {literal(_CELL_AFTER_COMMA)}),
            cell -> if(startswith(cell, '"'), {unquoted}, cell)),
        split({line}, ','))"""


def readable_size(size_bytes: str) -> str:
    """Format a byte count as a human-readable size, such as ``1.50 KB``."""
    units = ("B", "KB", "MB", "GB", "TB", "PB")
    exponent = f"least((length(bin({size_bytes})) - 1) div 10, {len(units) - 1})"
    return f"format_string('%.2f %s', {size_bytes} / pow(1024, {exponent}), {literal(units)}[{exponent}])"
