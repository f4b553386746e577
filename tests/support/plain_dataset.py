"""Pure-Python reference implementations of the labeled dataset statistics."""

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable

from tests.support.plain_flows import is_finite


def get_feature_names(rows: list[dict]) -> list[str]:
    return [name for name in rows[0] if name not in ("row_id", "attack_type", "label")]


def finite_values(rows: list[dict], name: str) -> list[float]:
    return [row[name] for row in rows if is_finite(row[name])]


def nan_to_none(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value


def duplicate_groups(rows: list[dict]) -> list[dict]:
    groups = defaultdict(list)
    feature_names = get_feature_names(rows)
    for row in rows:
        groups[
            row["label"], *(nan_to_none(row[name]) for name in feature_names)
        ].append(row["row_id"])
    return [
        {"row_id": min(ids), "label": key[0], "copies": len(ids)}
        for key, ids in groups.items()
    ]


def map_canonical_columns(rows: list[dict]) -> dict[str, str]:
    """Map each non-constant feature column to the first column with identical values, which may be itself."""
    first_column_by_values = {}
    return {
        name: first_column_by_values.setdefault(
            tuple(nan_to_none(row[name]) for row in rows), name
        )
        for name in get_feature_names(rows)
        if len(set(finite_values(rows, name))) > 1
    }


def filled(rows: list[dict], training_rows: list[dict] | None = None) -> list[dict]:
    medians = {
        name: statistics.median(finite_values(training_rows or rows, name) or [0.0])
        for name in get_feature_names(rows)
    }
    return [
        row
        | {name: median for name, median in medians.items() if not is_finite(row[name])}
        for row in rows
    ]


def compute_metrics(labels_and_predictions: Iterable[tuple]) -> dict:
    counts = Counter(labels_and_predictions)
    tn, fp, fn, tp = (counts[cell] for cell in [(0, 0), (0, 1), (1, 0), (1, 1)])
    fractions = {
        "accuracy": (tp + tn, counts.total()),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "fpr": (fp, fp + tn),
        "fnr": (fn, fn + tp),
    }
    return {"tn": tn, "fp": fp, "fn": fn, "tp": tp} | {
        name: a / b if b else 0 for name, (a, b) in fractions.items()
    }
