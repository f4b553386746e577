"""Input validation and the exception it raises."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class UnusableInput(ValueError):
    """Raised when a job receives invalid data, an invalid model or an invalid parameter."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``UnusableInput`` if any column is missing, listing the missing and available columns."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise UnusableInput(
            f"The input lacks {description}: {', '.join(missing)}. Columns found: {', '.join(available)}."
        )
