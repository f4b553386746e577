"""Feature selection: drop constant and duplicate columns, then rank the rest by random forest importance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floodsift.errors import UnusableInput
from floodsift.learning.trainer import Trainer
from floodsift.operators.evaluation import RECOMMENDED_IMPORTANCE, rank_importances
from floodsift.operators.quality import find_non_constant_columns
from floodsift.sources.storage import (
    exists,
    write_atomically,
    read_json_document,
    write_json_document,
)
from floodsift.sources.tables import create_local_dataframe

TOP_FEATURES = 20


def screen_features(imputed_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Classify each column as ``constant``, ``duplicate`` (of an earlier column) or ``candidate``."""
    duplicate_of = find_non_constant_columns(imputed_df, columns)
    return {
        name: (
            "constant"
            if name not in duplicate_of
            else "duplicate" if duplicate_of[name] else "candidate"
        )
        for name in columns
    }


def get_candidate_features(statuses: dict[str, str]) -> list[str]:
    """Return the features that passed screening, in column order."""
    return [name for name, status in statuses.items() if status == "candidate"]


@dataclass(frozen=True)
class FeatureRanking:
    """Screening status of each feature and importance of each candidate, both in column order."""

    statuses: dict[str, str]
    importances: dict[str, float]

    @classmethod
    def learn(cls, trainer: Trainer, statuses: dict[str, str]) -> "FeatureRanking":
        """Rank the candidate features with a random forest fitted only on the trainer's data."""
        return cls(
            statuses,
            trainer.fit("forest", get_candidate_features(statuses)).importances(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureRanking":
        """Load a ranking written by :meth:`save`."""
        if not exists(spark, f"{path}/features.json"):
            raise UnusableInput(
                f"There is no feature ranking at {path}; run select_features first."
            )
        document = read_json_document(spark, f"{path}/features.json")
        return cls(document["statuses"], document["importances"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the full and the top-20 importance tables, and the feature lists."""
        recommended = [
            name
            for name in self.ranked
            if self.importances[name] >= RECOMMENDED_IMPORTANCE
        ]
        feature_lists = {"top20": self.top, "recommended": recommended}

        def write_outputs(staging_dir: str) -> None:
            importance_df = self.table(spark)
            importance_df.write.parquet(f"{staging_dir}/importance")
            importance_df.filter("in_top20").write.parquet(
                f"{staging_dir}/top20_importance"
            )
            write_json_document(
                spark, f"{staging_dir}/features.json", feature_lists | vars(self)
            )

        write_atomically(spark, path, write_outputs)

    @property
    def ranked(self) -> list[str]:
        return sorted(self.importances, key=self.importances.get, reverse=True)

    @property
    def top(self) -> list[str]:
        return self.ranked[:TOP_FEATURES]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature. Only candidates have an importance and a rank."""
        features_df = create_local_dataframe(
            spark,
            [
                (index, name, status, self.importances.get(name))
                for index, (name, status) in enumerate(self.statuses.items())
            ],
            "place INT, feature STRING, status STRING, importance DOUBLE",
        )
        return rank_importances(features_df).selectExpr(
            "* EXCEPT (recommended)",
            f"(importance_rank <= {TOP_FEATURES}) IS TRUE AS in_top20",
            "recommended",
        )
