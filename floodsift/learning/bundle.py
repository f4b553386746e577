"""A trained classifier bundled with everything needed to score raw rows."""

from dataclasses import asdict, dataclass

from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from floodsift.errors import UnusableInput
from floodsift.functions.sql import let, literal
from floodsift.learning.logistic import LogisticModel
from floodsift.learning.preprocessor import Preprocessor
from floodsift.operators.scoring import prediction_exprs
from floodsift.sources.storage import (
    exists,
    write_atomically,
    read_json_document,
    write_json_document,
)

BINARY_CLASSES = (0, 1)


@dataclass(frozen=True)
class Bundle:
    """A model with its feature order, imputation medians, dropped columns, class names and metadata."""

    model: LogisticModel | classification.ProbabilisticClassificationModel
    features: list[str]
    preprocessor: Preprocessor
    classes: list
    metadata: dict

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        """Write the bundle atomically to a new directory."""
        manifest = {
            "model_class": type(self.model).__name__,
            "features": self.features,
            "preprocessor": asdict(self.preprocessor),
            "classes": self.classes,
            "metadata": self.metadata | metadata,
        }

        def write_bundle(output_dir: str) -> None:
            write_json_document(spark, f"{output_dir}/manifest.json", manifest)
            if isinstance(self.model, LogisticModel):
                write_json_document(
                    spark, f"{output_dir}/model.json", asdict(self.model)
                )
            else:
                self.model.save(f"{output_dir}/model")

        write_atomically(spark, path, write_bundle)

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        """Return whether the path contains a saved bundle."""
        return exists(spark, f"{path}/manifest.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load a bundle written by :meth:`save`."""
        if not cls.is_saved_at(spark, path):
            raise UnusableInput(f"There is no saved model at {path}.")
        manifest = read_json_document(spark, f"{path}/manifest.json")
        model_class = manifest.pop("model_class")
        if model_class == LogisticModel.__name__:
            model = LogisticModel(**read_json_document(spark, f"{path}/model.json"))
        else:
            model = getattr(classification, model_class).load(f"{path}/model")
        return cls(
            model, preprocessor=Preprocessor(**manifest.pop("preprocessor")), **manifest
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's mean decrease in impurity, or uniform importances if no tree has a split."""
        scores = self.model.featureImportances.toArray().tolist()
        return dict(
            zip(
                self.features,
                scores if any(scores) else [1 / len(scores)] * len(scores),
            )
        )

    def require_features(self, features: list[str]) -> None:
        """Raise ``UnusableInput`` unless the model was trained on exactly these features, in this order."""
        if features != self.features:
            raise UnusableInput(
                f"The model expects the features {self.features}, but the rows have {features}."
            )

    def with_probabilities(self, df: DataFrame, values: str | None = None) -> DataFrame:
        """Add per-class ``probabilities``, imputing medians for missing or non-numeric values and missing columns.

        ``values`` optionally names an array of already imputed features to use instead of the feature columns.
        """
        values = values or self.preprocessor.filled(df, self.features)
        if isinstance(self.model, LogisticModel):
            return df.selectExpr(
                "*",
                f"{let('array(1 - p, p)', p=self.model.probability(values))} AS probabilities",
            )
        scored_df = self.model.transform(
            df.withColumn(self.model.getFeaturesCol(), array_to_vector(expr(values)))
        )
        probability_col = self.model.getProbabilityCol()
        temp_cols = (
            self.model.getFeaturesCol(),
            self.model.getRawPredictionCol(),
            self.model.getPredictionCol(),
        )
        return scored_df.withColumn(
            "probabilities", vector_to_array(probability_col)
        ).drop(probability_col, *temp_cols)

    def predict(self, df: DataFrame, values: str | None = None) -> DataFrame:
        """Add a binary model's ``predicted_label``, ``p_normal`` and ``p_ddos``."""
        if self.classes != list(BINARY_CLASSES):
            raise UnusableInput(
                f"The model tells {self.classes} apart, not benign flows from attacks."
            )
        return self.with_probabilities(df, values).selectExpr(
            "* EXCEPT (probabilities)",
            "int(probabilities[1] > 0.5) AS predicted_label",
            "probabilities[0] AS p_normal",
            "probabilities[1] AS p_ddos",
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label``, ``prediction``, ``risk_level`` and ``confidence``, as the deployed tree does."""
        return self.predict(df).selectExpr(
            "* EXCEPT (p_normal, p_ddos)",
            *prediction_exprs("predicted_label"),
            "greatest(p_ddos, 1 - p_ddos) AS confidence",
        )

    def predict_type(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``predicted_type`` and its probability as ``confidence``."""
        return self.with_probabilities(df).selectExpr(
            "* EXCEPT (probabilities)",
            f"{literal(self.classes)}[array_position(probabilities, array_max(probabilities)) - 1] AS predicted_type",
            "array_max(probabilities) AS confidence",
        )

    def verify(self, raw_df: DataFrame) -> None:
        """Inject a NaN, an infinite and a missing feature, and raise if any row gets invalid probabilities."""
        non_finite_cols = dict(
            zip(self.features, (lit(float("nan")), lit(float("inf"))))
        )
        scored_df = self.predict(
            raw_df.withColumns(non_finite_cols).drop(*self.features[2:3])
        )
        is_valid = "p_ddos BETWEEN 0 AND 1 AND abs(p_normal + p_ddos - 1) < 1e-9 AND predicted_label IN (0, 1)"
        invalid_count = scored_df.selectExpr(
            f"count_if(({is_valid}) IS NOT TRUE)"
        ).first()[0]
        if invalid_count:
            raise UnusableInput(
                f"The bundle gives no proper probabilities for {invalid_count} raw rows."
            )
