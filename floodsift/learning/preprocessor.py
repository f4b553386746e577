"""Feature preprocessing fitted before model training: dropping unusable features and imputing missing values."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from floodsift.errors import UnusableInput
from floodsift.functions.numbers import is_finite
from floodsift.functions.sql import constant_array, quote_identifier
from floodsift.operators.quality import ColumnProfile, as_double, profile_columns
from floodsift.sources.storage import read_json_document, write_json_document


def _get_drop_reason(profile: ColumnProfile, drop_constant: bool) -> str | None:
    if not profile.finite:
        return "all_missing"
    has_single_observation = profile.finite == 1 and profile.gaps > 0
    return (
        "constant"
        if drop_constant and profile.is_constant and not has_single_observation
        else None
    )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted median imputer.

    Attributes:
        medians: Median of each retained feature, in feature order.
        dropped: Reason each dropped feature was removed.
        gaps: Missing value count of each feature in the training data.
    """

    medians: dict[str, float]
    dropped: dict[str, str] = field(default_factory=dict)
    gaps: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], drop_constant: bool = True
    ) -> "Preprocessor":
        """Drop all-missing and, optionally, constant features, and compute exact medians for the rest."""
        profiles = profile_columns(train_df, columns)
        drop_reasons = {
            name: _get_drop_reason(profile, drop_constant)
            for name, profile in profiles.items()
        }
        dropped = {name: reason for name, reason in drop_reasons.items() if reason}
        if len(dropped) == len(columns):
            raise UnusableInput(
                "No feature is left: each is empty or constant in the training rows."
            )
        medians = {
            name: profile.median
            for name, profile in profiles.items()
            if name not in dropped
        }
        return cls(
            medians, dropped, {name: profile.gaps for name, profile in profiles.items()}
        )

    @classmethod
    def fit_keeping_all(cls, df: DataFrame, columns: Sequence[str]) -> "Preprocessor":
        """Compute exact medians without dropping any features. All-missing features are imputed with 0."""
        profiles = profile_columns(df, columns)
        medians = {name: profile.median or 0.0 for name, profile in profiles.items()}
        return cls(
            medians, {}, {name: profile.gaps for name, profile in profiles.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        return cls(**read_json_document(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state as a single JSON document."""
        write_json_document(spark, path, asdict(self))

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def filled(self, df: DataFrame, features: Sequence[str]) -> str:
        """Return a SQL expression for the imputed feature array. Features absent from ``df`` use their median."""
        available_columns = set(df.columns)
        values_sql = ", ".join(
            as_double(name) if name in available_columns else "double(NULL)"
            for name in features
        )
        return self.fill(f"array({values_sql})", features)

    def fill(self, array_expr: str, features: Sequence[str]) -> str:
        """Return a SQL expression that replaces each non-finite array element with its feature's median."""
        medians = constant_array((self.medians[name] for name in features), "DOUBLE")
        return f"transform({array_expr}, (item, place) -> if({is_finite('item')}, item, {medians}[place]))"

    def apply(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select the passthrough columns, followed by the retained features in order with missing values imputed."""
        return df.selectExpr(
            *passthrough_columns, f"{self.filled(df, self.features)} AS filled"
        ).selectExpr(
            "* EXCEPT (filled)",
            *(
                f"get(filled, {index}) AS {quote_identifier(name)}"
                for index, name in enumerate(self.features)
            ),
        )
