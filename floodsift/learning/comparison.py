"""Compare three model types on two feature sets using holdout evaluation and cross-validation."""

import statistics
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floodsift.functions.sql import literal
from floodsift.learning.bundle import Bundle
from floodsift.learning.preprocessor import Preprocessor
from floodsift.learning.selection import FeatureRanking, get_candidate_features
from floodsift.learning.trainer import Trainer
from floodsift.operators.evaluation import (
    CONFUSION_CELLS,
    METRICS,
    compute_classification_metrics,
)
from floodsift.session import run_concurrently
from floodsift.sources.storage import materialize
from floodsift.sources.tables import create_local_dataframe

COMPARED_MODELS = ("logistic", "tree", "forest")

# Thresholds for rating an F1 change from the baseline as similar, or an F1 drop as moderate.
SIMILAR_F1_CHANGE = 0.01
MODERATE_F1_DROP = 0.05

_TRIAL_SCHEMA = ", ".join(
    [
        "feature_set STRING, model STRING, feature_count INT, train_rows BIGINT, test_rows BIGINT",
        *(f"{cell} BIGINT" for cell in CONFUSION_CELLS),
        *(f"{metric} DOUBLE" for metric in METRICS),
        "train_seconds DOUBLE, predict_seconds DOUBLE",
    ]
)


@dataclass(frozen=True)
class Trial:
    """A fitted model and its metrics on held-out data."""

    feature_set: str
    bundle: Bundle
    scores: dict
    predict_seconds: float

    @classmethod
    def run(cls, feature_set: str, bundle: Bundle, test_df: DataFrame) -> "Trial":
        """Evaluate the model on the test set and record the elapsed time."""
        start_time = time.perf_counter()
        scores = (
            compute_classification_metrics(bundle.predict(test_df)).first().asDict()
        )
        return cls(feature_set, bundle, scores, time.perf_counter() - start_time)

    def summary(self) -> dict:
        """Return the trial as a row of the comparison table."""
        return {
            "feature_set": self.feature_set,
            "model": self.bundle.metadata["model"],
            "feature_count": len(self.bundle.features),
            "train_rows": self.bundle.metadata["train_rows"],
            "test_rows": sum(self.scores[cell] for cell in CONFUSION_CELLS),
            **self.scores,
            "train_seconds": self.bundle.metadata["train_seconds"],
            "predict_seconds": self.predict_seconds,
        }


@dataclass(frozen=True)
class Contestants:
    """Fitted models paired with their feature set names. Built without test data to prevent leakage."""

    models: list[tuple[str, Bundle]]
    ranking: FeatureRanking | None = None

    @classmethod
    def on_features(
        cls, trainer: Trainer, feature_set: str, features: Sequence[str]
    ) -> "Contestants":
        """Fit one model of each type on the given features."""
        tasks = [
            partial(trainer.fit, model_type, features) for model_type in COMPARED_MODELS
        ]
        return cls(
            [
                (feature_set, bundle)
                for bundle in run_concurrently(trainer.examples.sparkSession, tasks)
            ]
        )

    @classmethod
    def on_candidates_and_top(
        cls,
        trainer: Trainer,
        statuses: dict[str, str],
        get_ranking: Callable[[], FeatureRanking] | None = None,
    ) -> "Contestants":
        """Fit each model type on all candidate features and on the top 20.

        The first forest ranks the features unless ``get_ranking`` is supplied. The top-20 fits block only
        on the ranking, not on the other models trained on the candidate features.
        """

        def fit_top() -> "Contestants":
            ranking = (
                get_ranking()
                if get_ranking
                else FeatureRanking.learn(trainer, statuses)
            )
            return cls(cls.on_features(trainer, "top20", ranking.top).models, ranking)

        fit_candidates = partial(
            cls.on_features, trainer, "candidate", get_candidate_features(statuses)
        )
        candidate_result, top_result = run_concurrently(
            trainer.examples.sparkSession, [fit_candidates, fit_top]
        )
        return cls(candidate_result.models + top_result.models, top_result.ranking)

    @classmethod
    def isolated(
        cls, train_df: DataFrame, columns: Sequence[str], seed: int, max_depth: int
    ) -> "Contestants":
        """Like :meth:`on_candidates_and_top`, but also fit the preprocessor and feature ranking on ``train_df``."""
        trainer = Trainer(
            train_df,
            Preprocessor.fit(train_df, columns),
            seed=seed,
            max_depth=max_depth,
        )
        statuses = {
            name: trainer.preprocessor.dropped.get(name, "candidate")
            for name in columns
        }
        return cls.on_candidates_and_top(trainer, statuses)

    def measure(self, test_df: DataFrame) -> "Comparison":
        """Materialize the test set once and evaluate the models sequentially so their timings are comparable."""
        materialized_df = materialize(test_df)
        return Comparison(
            [Trial.run(*model, materialized_df) for model in self.models], self.ranking
        )


@dataclass(frozen=True)
class Comparison:
    """Trials on the same test set, with the ranking, if any, used to select their top 20 features."""

    trials: list[Trial]
    ranking: FeatureRanking | None

    @property
    def best(self) -> Trial:
        """The best trial by F1, then recall (false negatives cost the most), then prediction speed."""
        return max(
            self.trials,
            key=lambda trial: (
                trial.scores["f1"],
                trial.scores["recall"],
                -trial.predict_seconds,
            ),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial, flagging the best overall, by F1 and by recall. Ties go to the first trial."""
        best_trials = [
            self.best,
            *(
                max(self.trials, key=lambda trial: trial.scores[metric])
                for metric in ("f1", "recall")
            ),
        ]
        rows = [
            (*trial.summary().values(), *(trial is best for best in best_trials))
            for trial in self.trials
        ]
        return create_local_dataframe(
            spark,
            rows,
            f"{_TRIAL_SCHEMA}, is_best BOOLEAN, best_f1 BOOLEAN, best_recall BOOLEAN",
        )

    def speed_ranks(self, spark: SparkSession) -> DataFrame:
        """Rank the trials by training time and by prediction time, where 1 is the fastest."""
        ranks = (
            f"rank() OVER (ORDER BY {step}_seconds) AS {step}_time_rank"
            for step in ("train", "predict")
        )
        return self.table(spark).selectExpr("feature_set", "model", *ranks)


def compare_to_baseline(
    metrics_df: DataFrame, baseline_f1: float, baseline_recall: float
) -> DataFrame:
    """Add the F1 and recall changes from the baseline, and a ``verdict`` rating the F1 change."""
    return metrics_df.selectExpr(
        "*",
        f"f1 - {literal(baseline_f1)} AS f1_change",
        f"recall - {literal(baseline_recall)} AS recall_change",
        f"""CASE WHEN abs(f1_change) < {literal(SIMILAR_F1_CHANGE)} THEN 'similar'
                 WHEN f1_change < 0 AND -f1_change < {literal(MODERATE_F1_DROP)} THEN 'moderate'
                 ELSE 'significant' END AS verdict""",
    )


@dataclass(frozen=True)
class CrossValidation:
    """Independent per-fold comparisons for model selection, plus a final comparison on the test set."""

    folds: list[Comparison]
    final: Comparison

    @classmethod
    def run(
        cls,
        train_df: DataFrame,
        test_df: DataFrame,
        columns: Sequence[str],
        folds: int,
        seed: int,
        max_depth: int,
    ) -> "CrossValidation":
        """Cross-validate using the ``fold`` column of ``train_df``, and refit on the full training set.

        The final models are evaluated last, when nothing else is running.
        """

        def evaluate_fold(fold: int) -> Comparison:
            fitted = Contestants.isolated(
                train_df.filter(f"fold != {fold}"), columns, seed, max_depth
            )
            return fitted.measure(train_df.filter(f"fold = {fold}"))

        refit = partial(Contestants.isolated, train_df, columns, seed, max_depth)
        *fold_results, final_models = run_concurrently(
            train_df.sparkSession,
            [*(partial(evaluate_fold, n + 1) for n in range(folds)), refit],
        )
        return cls(fold_results, final_models.measure(test_df))

    def _fold_f1(self, trial_index: int) -> list[float]:
        return [fold.trials[trial_index].scores["f1"] for fold in self.folds]

    def summaries(self) -> list[dict]:
        """Return the final trial summary, fold scores and ``is_winner`` flag for each feature set and model."""
        scores = [
            self._fold_f1(trial_index) for trial_index in range(len(self.final.trials))
        ]
        means = [statistics.fmean(fold_f1) for fold_f1 in scores]
        return [
            trial.summary()
            | {
                "fold_f1": [round(f1, 6) for f1 in scores[trial_index]],
                "cv_mean_f1": means[trial_index],
                "cv_std_f1": statistics.pstdev(scores[trial_index]),
                "is_winner": trial_index == means.index(max(means)),
            }
            for trial_index, trial in enumerate(self.final.trials)
        ]

    def winner(self) -> tuple[Bundle, dict]:
        """Return the model with the highest mean F1 across folds, refitted on all training data, and its summary."""
        return next(
            (trial.bundle, row)
            for trial, row in zip(self.final.trials, self.summaries())
            if row["is_winner"]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the summaries as a DataFrame."""
        schema = f"{_TRIAL_SCHEMA}, fold_f1 ARRAY<DOUBLE>, cv_mean_f1 DOUBLE, cv_std_f1 DOUBLE, is_winner BOOLEAN"
        return create_local_dataframe(
            spark, [row.values() for row in self.summaries()], schema
        )
