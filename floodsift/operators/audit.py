"""Analyze the audit log for changed predictions and feature drift from the training data."""

from pyspark.sql import DataFrame

from floodsift.errors import require_columns
from floodsift.functions import strict_json
from floodsift.functions.numbers import all_finite, is_finite
from floodsift.functions.sql import let, literal, to_aliased_columns
from floodsift.operators.scoring import Trees, score_with_tree
from floodsift.operators.slices import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_ROWS_FRAME,
    over,
    slice_by_order,
)
from floodsift.schemas import MODEL_FEATURE_NAMES, MODEL_FEATURES
from floodsift.sources.tables import create_local_dataframe


def validate_audit_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its validation ``status``, ``logged_prediction`` and feature values (``numbers``).

    A line is ``ok`` only if it has exactly the 20 model features, each a finite JSON number.
    """
    features_expr = strict_json.member("entry", "features")
    entry_expr = strict_json.parse_object("line_text", ["prediction", "features"])
    values_expr = let(
        strict_json.as_numbers("given", strict_json.as_number),
        logged=strict_json.parse_nested_object(features_expr, MODEL_FEATURE_NAMES),
        given=strict_json.get_members("logged", MODEL_FEATURE_NAMES),
    )
    entries = lines.selectExpr("line_id", f"explode(array({entry_expr})) AS entry")
    parsed = entries.selectExpr("*", f"explode(array({values_expr})) AS numbers")
    return parsed.selectExpr(
        "line_id",
        f"""CASE WHEN entry IS NULL THEN 'unreadable'
                 WHEN NOT {all_finite("numbers")} THEN 'bad_features'
                 WHEN {strict_json.member_count(features_expr)} > {len(MODEL_FEATURES)} THEN 'bad_features'
                 ELSE 'ok' END AS status""",
        f"{strict_json.as_string(strict_json.member('entry', 'prediction'))} AS logged_prediction",
        "numbers",
    )


def replay_audit_log(lines: DataFrame, tree: Trees) -> DataFrame:
    """Rescore each valid line and flag predictions that differ from the logged ones."""
    vectors = validate_audit_lines(lines).selectExpr(
        "*",
        *(f"numbers[{index}] AS {name}" for index, name in enumerate(MODEL_FEATURES)),
    )
    return score_with_tree(vectors, tree).selectExpr(
        "line_id",
        "status",
        "logged_prediction",
        "if(status = 'ok', prediction, NULL) AS prediction",
        "if(status = 'ok', confidence, NULL) AS confidence",
        "if(status = 'ok', prediction != logged_prediction, NULL) AS changed",
    )


def _compute_ks_distances(counts: DataFrame) -> DataFrame:
    """Compute the distance between the live and training CDFs at each value. A feature's maximum is its KS distance."""
    datasets = ("live", "train")
    slice_offsets = (
        counts.groupBy("place", "slice")
        .agg(
            *to_aliased_columns(**{dataset: f"sum({dataset})" for dataset in datasets})
        )
        .selectExpr(
            "place",
            "slice",
            *(
                f"coalesce(sum({dataset}) {over(['place'], 'slice', PRECEDING_ROWS_FRAME)}, 0) AS {dataset}_below"
                for dataset in datasets
            ),
            *(
                f"sum({dataset}) {over(['place'])} AS {dataset}_total"
                for dataset in datasets
            ),
        )
    )
    cumulative_window = over(["place", "slice"], "value", CUMULATIVE_ROWS_FRAME)
    live_cdf, train_cdf = (
        f"try_divide({dataset}_below + sum({dataset}) {cumulative_window}, {dataset}_total)"
        for dataset in datasets
    )
    return counts.join(slice_offsets, ["place", "slice"]).selectExpr(
        *counts.columns, f"abs({live_cdf} - {train_cdf}) AS distance"
    )


def live_feature_drift(lines: DataFrame, labeled: DataFrame) -> DataFrame:
    """Compare live and training data per model feature: counts, means and the exact Kolmogorov-Smirnov distance."""
    require_columns(labeled, MODEL_FEATURES, "model features")
    live = (
        validate_audit_lines(lines)
        .filter("status = 'ok'")
        .selectExpr("true AS is_live", "numbers")
    )
    train = labeled.selectExpr(
        "false AS is_live", f"array({', '.join(MODEL_FEATURES)}) AS numbers"
    )
    counts = (
        live.unionByName(train)
        .selectExpr("is_live", "posexplode_outer(numbers) AS (place, value)")
        .filter(is_finite("value"))
        .groupBy("place", "value")
        .agg(
            *to_aliased_columns(live="count_if(is_live)", train="count_if(NOT is_live)")
        )
    )
    zero_counts = create_local_dataframe(
        lines.sparkSession,
        [(index, 0, 0) for index in range(len(MODEL_FEATURES))],
        "place INT, live LONG, train LONG",
    )
    return (
        _compute_ks_distances(slice_by_order(counts, "place", "value"))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            *to_aliased_columns(
                live_count="sum(live)",
                train_count="sum(train)",
                live_mean="try_divide(sum(value * live), sum(live))",
                train_mean="try_divide(sum(value * train), sum(train))",
                ks_distance="max(distance)",
            )
        )
        .selectExpr(f"{literal(MODEL_FEATURES)}[place] AS feature", "* EXCEPT (place)")
    )
