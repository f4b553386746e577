"""Classifier training on a shared, prepared training set."""

import math
import threading
import time
from collections.abc import Sequence
from contextlib import nullcontext
from functools import cached_property

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from floodsift.errors import UnusableInput, require_columns
from floodsift.functions.sql import literal, to_aliased_columns
from floodsift.learning.bundle import BINARY_CLASSES, Bundle
from floodsift.learning.logistic import fit_logistic
from floodsift.learning.preprocessor import Preprocessor
from floodsift.operators.joins import collect_at_most
from floodsift.operators.sampling import DEFAULT_SEED
from floodsift.sources.storage import materialize

MAX_CLASSES = 1000
FOREST_TREES = 100
BOOSTED_TREES = 10

# Each tree level requires a scan of the training data, and boosting repeats those scans for every tree.
DEFAULT_MAX_DEPTH = 8
DEFAULT_BOOSTED_DEPTH = 5
MAX_SUPPORTED_DEPTH = 30

# Each running tree-based fit caches its own binned copy of the training data. Logistic regression caches nothing.
MAX_CONCURRENT_FITS = 4

# Each training pass runs one task per partition. Spark ML also seeds its sampling per partition, so the
# partition count depends only on the row count, never on the cluster size.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 250_000
_TASKS_FOR_SMALL_SETS = 8

# Bootstrap sampling ignores weights. A row split into this many parts is missed by only one tree in nine million.
_BOOTSTRAP_PARTITIONS = 16

_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)

_COLUMN_PARAMS = {
    "featuresCol": "model_input",
    "labelCol": "class_index",
    "weightCol": "copies",
    "predictionCol": "model_prediction",
}


def _build_estimator(
    model_type: str, max_depth: int, seed: int, row_count: int
) -> Estimator:
    def get_leaf_params(min_rows: int) -> dict[str, float]:
        """Express the minimum leaf size as a weight fraction, so that duplicate rows count toward it."""
        return {"minWeightFractionPerNode": min((min_rows - 0.5) / row_count, 0.25)}

    common_params = _COLUMN_PARAMS | {"maxDepth": max_depth, "seed": seed}
    match model_type:
        case "tree":
            return DecisionTreeClassifier(
                **common_params, **get_leaf_params(2), maxBins=64
            )
        case "forest":
            return RandomForestClassifier(**common_params, numTrees=FOREST_TREES)
        case "boosted":
            return GBTClassifier(
                **common_params,
                **get_leaf_params(5),
                maxIter=BOOSTED_TREES,
                stepSize=0.4,
            )
    raise UnusableInput(
        f"Unknown model {model_type!r}; choose logistic, tree, forest or boosted."
    )


def get_class_labels(df: DataFrame, target: str, min_rows: int = 1) -> list:
    """Return the sorted, distinct non-null values of ``target`` that occur in at least ``min_rows`` rows."""
    require_columns(df, [target], "the column to learn")
    counts_df = df.groupBy(target).count().dropna().filter(f"count >= {min_rows}")
    return sorted(
        row[0]
        for row in collect_at_most(
            counts_df, MAX_CLASSES, f"different values of {target}"
        )
    )


class Trainer:
    """Prepares a training set once and fits any number of models on it.

    Duplicate rows are collapsed into one weighted row, which removes their skew without changing the loss.
    The rows are then partitioned and sorted by content, and checkpointed. Fits are therefore independent of
    IDs, input order and cluster size, and losing an executor only requires rereading its partitions.
    """

    def __init__(
        self,
        df: DataFrame,
        preprocessor: Preprocessor,
        target: str = "label",
        classes: Sequence = BINARY_CLASSES,
        seed: int = DEFAULT_SEED,
        max_depth: int = DEFAULT_MAX_DEPTH,
        favor_rare_classes: bool = False,
    ):
        if not 0 <= max_depth <= MAX_SUPPORTED_DEPTH:
            raise UnusableInput(
                f"max_depth must lie between 0 and {MAX_SUPPORTED_DEPTH}."
            )
        self.preprocessor = preprocessor
        self.classes = list(classes)
        self.seed = seed
        self.max_depth = max_depth
        self._fitted: dict[tuple, Bundle] = {}
        self._fitting: dict[tuple, threading.Lock] = {}
        labeled_df = df.filter(f"{target} IS NOT NULL")
        self.row_count = labeled_df.count()
        if not self.row_count:
            raise UnusableInput(f"There are no training rows with a {target}.")
        min_partitions = min(
            math.ceil(self.row_count / _MIN_ROWS_PER_TASK), _TASKS_FOR_SMALL_SETS
        )
        weight = (
            f"{literal(self._class_weights(labeled_df, target))}[int(class_index)]"
            if favor_rare_classes
            else "1D"
        )
        group_keys = to_aliased_columns(
            class_index=f"double(array_position({literal(self.classes)}, {target}) - 1)",
            filled=preprocessor.filled(df, preprocessor.features),
        )
        self.examples = materialize(
            labeled_df.groupBy(*group_keys)
            .agg(*to_aliased_columns(repeats="count(*)"))
            .selectExpr("*", f"repeats * {weight} AS copies")
            .repartition(
                max(min_partitions, math.ceil(self.row_count / _MAX_ROWS_PER_TASK)),
                "filled",
            )
            .sortWithinPartitions("filled", "class_index")
        )

    def _class_weights(self, labeled_df: DataFrame, target: str) -> list[float]:
        """Return weights that make each class's total weight proportional to the square root of its size.

        The weights are normalized to a mean of 1 over all rows.
        """
        counts = dict(
            collect_at_most(
                labeled_df.groupBy(target).count(),
                MAX_CLASSES,
                f"different values of {target}",
            )
        )
        scale = self.row_count / sum(map(math.sqrt, counts.values()))
        return [scale / math.sqrt(counts.get(label, 1)) for label in self.classes]

    @cached_property
    def scaling(self) -> dict[str, list[float]]:
        """``[mean, scale]`` per feature, where scale is the population standard deviation, or 1 if constant.

        Values are centered on the median, which is within one standard deviation of the mean, to avoid
        catastrophic cancellation.
        """
        medians = list(self.preprocessor.medians.values())
        total_weight = self.row_count
        moments_df = (
            self.examples.selectExpr("copies", "posexplode(filled) AS (place, value)")
            .selectExpr(
                "copies", "place", f"value - {literal(medians)}[place] AS offset"
            )
            .groupBy("place")
            .agg(
                *to_aliased_columns(
                    mean="sum(copies * offset)", square="sum(copies * offset * offset)"
                )
            )
            .selectExpr(
                "place",
                f"mean / {total_weight} AS mean",
                f"square / {total_weight} AS square",
            )
        )
        return {
            name: [
                median + row.mean,
                math.sqrt(max(row.square - row.mean**2, 0.0)) or 1.0,
            ]
            for (name, median), row in zip(
                self.preprocessor.medians.items(),
                sorted(moments_df.collect()),
                strict=True,
            )
        }

    def fit(self, model_type: str, features: Sequence[str] | None = None) -> Bundle:
        """Fit a ``logistic``, ``tree``, ``forest`` or ``boosted`` model, cached by model type and feature set."""
        features = [
            name
            for name in self.preprocessor.features
            if features is None or name in features
        ]
        if not features:
            raise UnusableInput("There is no feature to learn from.")
        cache_key = (model_type, *features)
        with self._fitting.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._fitted:
                with nullcontext() if model_type == "logistic" else _fit_semaphore:
                    self._fitted[cache_key] = self._fit(model_type, features)
        return self._fitted[cache_key]

    def _fit(self, model_type: str, features: list[str]) -> Bundle:
        start_time = time.perf_counter()
        features_sql = ", ".join(
            f"get(filled, {self.preprocessor.features.index(name)})"
            for name in features
        )
        df = self.examples
        if model_type == "forest":
            exploded_df = df.selectExpr(
                "*",
                f"explode(sequence(1, least(repeats, {_BOOTSTRAP_PARTITIONS}))) AS part",
            )
            part_weight = (
                f"copies / repeats * ((repeats - part) DIV {_BOOTSTRAP_PARTITIONS} + 1)"
            )
            df = exploded_df.withColumn("copies", expr(part_weight))
        df = df.selectExpr(
            f"array({features_sql}) AS features", "class_index", "copies"
        )
        if model_type == "logistic":
            means, scales = zip(*(self.scaling[name] for name in features))
            model = fit_logistic(df, list(means), list(scales))
        else:
            estimator = _build_estimator(
                model_type, self.max_depth, self.seed, self.row_count
            )
            model = estimator.fit(self._described(df, len(features)))
        elapsed = time.perf_counter() - start_time
        metadata = {
            "model": model_type,
            "train_rows": self.row_count,
            "train_seconds": elapsed,
            "seed": self.seed,
        }
        return Bundle(model, features, self.preprocessor, self.classes, metadata)

    def _described(self, df: DataFrame, width: int) -> DataFrame:
        """Vectorize the features and attach metadata so Spark ML skips its scans for vector size and class count."""
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.classes), 2)}
        }
        return df.select(
            array_to_vector("features").alias(
                "model_input", metadata={"ml_attr": {"num_attrs": width}}
            ),
            col("class_index").alias("class_index", metadata=label_metadata),
            "copies",
        )
