"""Flood type classification from per-target window metrics: rates, SYN ratio, source entropy and packet mix.

Labels come from the operators' log of attack periods. Inference needs only window aggregates
and no per-flow state, which is the first resource to be exhausted during a flood.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from floodsift.errors import UnusableInput
from floodsift.functions.sql import literal, to_aliased_columns
from floodsift.functions.times import floor_to_multiple, seconds_to_micros
from floodsift.learning.bundle import Bundle
from floodsift.learning.preprocessor import Preprocessor
from floodsift.learning.trainer import Trainer, get_class_labels
from floodsift.operators.backtest import join_packets_to_periods
from floodsift.operators.rates import (
    WINDOW_METRICS,
    WINDOW_TRAFFIC_SHARES,
    SlidingWindows,
    compute_target_window_metrics,
)
from floodsift.operators.raw_csv import BENIGN_LABEL

WINDOW_FEATURES = (*WINDOW_METRICS, *WINDOW_TRAFFIC_SHARES)
WINDOW_KEY = ("window_start", "dst_ip")

# Windows overlap and floods span many of them, so hold out every fifth 5-minute block to limit leakage.
_BLOCK_US = seconds_to_micros(300)
HOLDOUT_CONDITION = f"pmod({floor_to_multiple('unix_micros(window_start)', _BLOCK_US)} div {_BLOCK_US}, 5) = 0"


def build_labeled_windows(
    packets_df: DataFrame, periods_df: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Compute per-target window metrics and add a ``logged_type`` label.

    The label is the attack type of the period covering the most packets in the window, provided it
    covers at least half of them. Otherwise the window is labeled benign.
    """
    dominant_period_df = (
        join_packets_to_periods(packets_df, periods_df)
        .groupBy(windows.column(), "dst_ip", "period_id", "attack_type")
        .agg(*to_aliased_columns(packets="count(*)"))
        .groupBy(*to_aliased_columns(window_start="window.start"), "dst_ip")
        .agg(*to_aliased_columns(period="max(struct(packets, attack_type))"))
    )
    logged_type = f"if(2 * period.packets >= packet_count, period.attack_type, {literal(BENIGN_LABEL)})"
    return (
        compute_target_window_metrics(packets_df, windows)
        .join(dominant_period_df, list(WINDOW_KEY), "left")
        .selectExpr("* EXCEPT (period)", f"{logged_type} AS logged_type")
    )


@dataclass(frozen=True)
class WindowModel:
    """A random forest over window metrics, with the window configuration used to train it."""

    bundle: Bundle
    windows: SlidingWindows

    @classmethod
    def fit(
        cls, df: DataFrame, windows: SlidingWindows, max_depth: int
    ) -> "WindowModel":
        """Train a classifier for ``logged_type``. Flood windows are rare, so their classes are upweighted."""
        classes = get_class_labels(df, "logged_type")
        if len(classes) < 2:
            raise UnusableInput(
                f"The training windows have only the types {classes}. Give a longer capture with logged attacks, "
                "or hold out fewer windows."
            )
        preprocessor = Preprocessor.fit_keeping_all(df, WINDOW_FEATURES)
        trainer = Trainer(
            df,
            preprocessor,
            "logged_type",
            classes,
            max_depth=max_depth,
            favor_rare_classes=True,
        )
        return cls(trainer.fit("forest"), windows)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.bundle.save(spark, path, windows=asdict(self.windows))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WindowModel":
        """Load a model written by :meth:`save`."""
        bundle = Bundle.load(spark, path)
        bundle.require_features(list(WINDOW_FEATURES))
        return cls(bundle, SlidingWindows(**bundle.metadata["windows"]))

    def classify(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``predicted_type`` and ``confidence``, and drop the source count and traffic share columns."""
        return self.bundle.predict_type(metrics_df).drop(
            "source_count", *WINDOW_TRAFFIC_SHARES
        )
