"""Tests for the limits that keep a job from exhausting memory or disk."""

import os
import subprocess
import sys
import threading
import time
from functools import partial
from pathlib import Path

import pytest

import floodsift
from floodsift.errors import UnusableInput
from floodsift.learning.comparison import Contestants
from floodsift.learning.preprocessor import Preprocessor
from floodsift.learning.selection import FeatureRanking
from floodsift.learning.trainer import MAX_CONCURRENT_FITS, Trainer
from floodsift.operators import raw_dataset
from floodsift.plans import raw_exports
from floodsift.session import run_concurrently


def test_preprocess_report_rejects_too_many_distinct_labels(
    spark, typical, monkeypatch
):
    monkeypatch.setattr(raw_dataset, "MAX_RAW_LABELS", 1)
    with pytest.raises(UnusableInput, match="different labels"):
        raw_exports.preprocess_report(spark, typical)


def test_trainer_limits_concurrent_fits(spark, monkeypatch):
    features = [f"feature_{i}" for i in range(2 * MAX_CONCURRENT_FITS)]
    df = spark.range(20).selectExpr(
        "int(id % 2) AS label", *(f"double(id) AS {name}" for name in features)
    )
    trainer = Trainer(df, Preprocessor.fit_keeping_all(df, features))
    barrier = threading.Barrier(MAX_CONCURRENT_FITS, timeout=60)
    active_fits = set()
    active_counts = []

    def slow_fit(model_type: str, selected_features: list[str]) -> None:
        active_fits.add(selected_features[0])
        barrier.wait()
        time.sleep(0.5)
        active_counts.append(len(active_fits))
        active_fits.remove(selected_features[0])

    monkeypatch.setattr(trainer, "_fit", slow_fit)
    run_concurrently(spark, [partial(trainer.fit, "tree", [name]) for name in features])
    assert (
        len(active_counts) == len(features)
        and max(active_counts) == MAX_CONCURRENT_FITS
    )


def test_logistic_fit_does_not_count_toward_concurrency_limit(spark, monkeypatch):
    features = [f"feature_{i}" for i in range(MAX_CONCURRENT_FITS)]
    df = spark.range(20).selectExpr(
        "int(id % 2) AS label", *(f"double(id) AS {name}" for name in features)
    )
    trainer = Trainer(df, Preprocessor(dict.fromkeys(features, 0.0)))
    fits = [
        partial(trainer.fit, "logistic"),
        *(partial(trainer.fit, "tree", [name]) for name in features),
    ]
    barrier = threading.Barrier(len(fits), timeout=20)
    monkeypatch.setattr(
        trainer, "_fit", lambda model_type, selected_features: barrier.wait()
    )
    assert sorted(run_concurrently(spark, fits)) == list(range(len(fits)))


@pytest.mark.parametrize("top", [["a"], ["a", "b"]])
def test_top_feature_fits_wait_only_for_ranking_and_each_model_is_fitted_once(
    spark, monkeypatch, top
):
    df = spark.range(20).selectExpr(
        "int(id % 2) AS label", "double(id) AS a", "double(-id) AS b"
    )
    trainer = Trainer(df, Preprocessor({"a": 0.0, "b": 0.0}))
    statuses = dict.fromkeys("ab", "candidate")
    ranking_ready = threading.Event()
    completed_fits = []

    def slow_fit(model_type: str, features: list[str]) -> tuple:
        assert model_type != "logistic" or ranking_ready.wait(20)
        time.sleep(0.5)
        completed_fits.append((model_type, *features))
        return model_type, *features

    def rank_features() -> FeatureRanking:
        ranking_ready.set()
        return FeatureRanking(statuses, dict.fromkeys(top, 1.0))

    monkeypatch.setattr(trainer, "_fit", slow_fit)
    models = [
        model
        for _, model in Contestants.on_candidates_and_top(
            trainer, statuses, rank_features
        ).models
    ]
    assert models == [
        (model_type, *features)
        for features in ("ab", top)
        for model_type in ("logistic", "tree", "forest")
    ]
    assert sorted(completed_fits) == sorted(set(models))


def test_local_scratch_directory_is_removed_on_process_exit(tmp_path):
    script = """from floodsift.sources.storage import _local_scratch
with open(_local_scratch().name + "/part", "w") as part:
    print(part.name)"""
    env = os.environ | {"TMPDIR": str(tmp_path)}
    root = Path(floodsift.__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], env=env, cwd=root, text=True, timeout=120
    )
    assert Path(stdout.strip()).is_relative_to(tmp_path) and not list(
        tmp_path.iterdir()
    )
