"""Validation and scoring of the JSON requests logged by the service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floodsift.functions import strict_json
from floodsift.functions.numbers import (
    all_finite,
    finite_or,
    is_finite,
    is_integer_text,
)
from floodsift.functions.sql import let, literal, is_in
from floodsift.operators.scoring import Classifier, prediction_exprs
from floodsift.schemas import (
    FLOW_KEY,
    MODEL_FEATURE_NAMES,
    MODEL_FEATURES,
    RECORD_COLUMNS,
)

FEATURE_ENDPOINTS = ("predict", "analyze")

# Schema of a posted record: field names, maximum text lengths, integer fields and required fields.
FLOW_FIELDS = (*FLOW_KEY, "flow_duration", "packet_count")
PREDICTION_FIELDS = ("prediction", "risk_level", "confidence")
MAX_TEXT_LENGTHS = {
    "source_ip": 45,
    "destination_ip": 45,
    "protocol": 20,
    "prediction": 50,
    "risk_level": 20,
}
INTEGER_FIELDS = ("source_port", "destination_port", "packet_count")
REQUIRED_FIELDS = ("source_ip", "destination_ip", "prediction", "risk_level")

# Default values for fields omitted from the request.
POST_DEFAULTS = {"protocol": "TCP"}
SAMPLE_DEFAULTS = {
    "source_ip": "127.0.0.1",
    "destination_ip": "10.0.0.1",
    "protocol": "TCP",
}

_EMPTY_STRING_ARRAY = "cast(array() AS ARRAY<STRING>)"
_REPORTED_CONFIDENCE = "bround(confidence, 4)"


def _payload_field_expr(name: str) -> str:
    return strict_json.member("payload", name)


def _parsed(
    requests_df: DataFrame, endpoints: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Deduplicate the requests to ``endpoints`` and parse each body into ``payload``.

    The ``explode`` blocks predicate pushdown, which would make downstream filters parse the JSON again.
    """
    deduplicated_df = (
        requests_df.filter(is_in("endpoint", endpoints))
        .select("request_id", "received_at", "body")
        .distinct()
    )
    return deduplicated_df.selectExpr(
        "*",
        f"explode(array({strict_json.parse_object('body', field_names)})) AS payload",
    )


def _feature_value_expr(given: str) -> str:
    return f"coalesce({strict_json.coerce_to_number(given)}, double({strict_json.as_boolean(given)}))"


def parse_feature_payloads(
    requests_df: DataFrame, endpoints: Sequence[str] = FEATURE_ENDPOINTS
) -> DataFrame:
    """Parse requests and extract the model features, flat or nested, into ``given`` (raw) and ``numbers`` (numeric)."""
    flat_expr, nested_expr = (
        strict_json.get_members(struct, MODEL_FEATURE_NAMES)
        for struct in ("payload", "nested")
    )
    return _parsed(
        requests_df, endpoints, ["features", *MODEL_FEATURE_NAMES, *FLOW_FIELDS]
    ).selectExpr(
        "*",
        f"{strict_json.parse_nested_object(_payload_field_expr('features'), MODEL_FEATURE_NAMES)} AS nested",
        f"if(nested IS NULL, {flat_expr}, {nested_expr}) AS given",
        f"{strict_json.as_numbers('given', _feature_value_expr)} AS numbers",
    )


def validate_features(
    requests_df: DataFrame, endpoints: Sequence[str] = FEATURE_ENDPOINTS
) -> DataFrame:
    """Return each request's 20 feature values, or its first rejection ``reason`` and ``bad_features``."""
    names_expr = literal(MODEL_FEATURE_NAMES)
    first_invalid_index = f"int(array_position(transform(numbers, item -> {is_finite('item')} IS TRUE), false)) - 1"
    validated_df = parse_feature_payloads(requests_df, endpoints).selectExpr(
        "*",
        f"if({all_finite('numbers')}, -1, {first_invalid_index}) AS fault",
        f"""CASE WHEN payload IS NULL THEN 'bad_json'
                 WHEN fault < 0 THEN NULL
                 WHEN exists(given, item -> item IS NULL) THEN 'missing'
                 WHEN {strict_json.is_absent_or_null("get(given, fault)")} THEN 'null'
                 WHEN get(numbers, fault) IS NULL THEN 'not_numeric'
                 WHEN isnan(get(numbers, fault)) THEN 'nan'
                 ELSE 'infinite' END AS reason""",
    )
    return validated_df.selectExpr(
        "request_id",
        "received_at",
        "body",
        "payload",
        "reason",
        f"""CASE WHEN reason IS NULL OR reason = 'bad_json' THEN {_EMPTY_STRING_ARRAY}
                 WHEN reason = 'missing' THEN filter({names_expr}, (name, place) -> given[place] IS NULL)
                 ELSE array(get({names_expr}, fault)) END AS bad_features""",
        *(
            f"if(reason IS NULL, numbers[{index}], NULL) AS {name}"
            for index, name in enumerate(MODEL_FEATURES)
        ),
    )


def predict_requests(requests_df: DataFrame, model: Classifier) -> DataFrame:
    """Return the prediction or the rejection reason for each prediction request."""
    return model.classify(validate_features(requests_df, ["predict"])).selectExpr(
        "request_id",
        "if(reason IS NULL, 'success', 'error') AS status",
        "reason",
        "bad_features",
        "if(reason IS NULL, prediction, NULL) AS prediction",
        "if(reason IS NULL, risk_level, NULL) AS risk_level",
        f"if(reason IS NULL, {_REPORTED_CONFIDENCE}, NULL) AS confidence",
    )


def _finite_number_expr(name: str) -> str:
    return let(
        finite_or("number", None),
        number=strict_json.coerce_to_number(_payload_field_expr(name)),
    )


def _cast_field_expr(name: str) -> str:
    """Return SQL that casts a payload field to its storage type, yielding null if it is absent, null or invalid."""
    text_expr = strict_json.as_string(_payload_field_expr(name))
    if name in MAX_TEXT_LENGTHS:
        return f"if(length({text_expr}) <= {MAX_TEXT_LENGTHS[name]}, {text_expr}, NULL) AS {name}"
    if name in INTEGER_FIELDS:
        int_expr = f"try_cast({strict_json.coerce_to_number(_payload_field_expr(name))} AS INT)"
        return f"if({is_integer_text(text_expr)} IS FALSE, NULL, {int_expr}) AS {name}"
    return f"{_finite_number_expr(name)} AS {name}"


def _has_invalid_value_expr(field_names: Sequence[str]) -> str:
    return " OR ".join(
        f"({name} IS NULL AND NOT {strict_json.is_absent_or_null(_payload_field_expr(name))})"
        for name in field_names
    )


def _select_outcome_columns(
    validated_df: DataFrame,
    source_type: str,
    defaults: dict[str, str],
    *extra_columns: str,
) -> DataFrame:
    value_exprs = {"created_at": "received_at", "source_type": literal(source_type)}
    value_exprs |= {
        name: f"coalesce({name}, {literal(default)})"
        for name, default in defaults.items()
    }
    record_exprs = (
        f"if(reason IS NULL, {value_exprs.get(name, name)}, NULL) AS {name}"
        for name in RECORD_COLUMNS
    )
    return validated_df.selectExpr(
        "request_id", "body", "reason", *extra_columns, *record_exprs
    )


def process_sample_requests(requests_df: DataFrame, model: Classifier) -> DataFrame:
    """Validate and score each submitted sample flow, returning the record to store or a rejection ``reason``."""
    typed_df = model.classify(validate_features(requests_df, ["analyze"])).selectExpr(
        "*", *map(_cast_field_expr, FLOW_FIELDS)
    )
    validated_df = typed_df.selectExpr(
        "* EXCEPT (reason, confidence)",
        f"coalesce(reason, if({_has_invalid_value_expr(FLOW_FIELDS)}, 'bad_value', NULL)) AS reason",
        f"{_REPORTED_CONFIDENCE} AS confidence",
    )
    return _select_outcome_columns(validated_df, "sample", SAMPLE_DEFAULTS)


def process_post_requests(requests_df: DataFrame) -> DataFrame:
    """Validate each posted flow, returning the record to store or a rejection ``reason`` and any ``missing_fields``."""
    field_names = (*FLOW_FIELDS, *PREDICTION_FIELDS)
    missing_fields_sql = ", ".join(
        f"if({strict_json.is_absent_or_null(_payload_field_expr(name))}, '{name}', NULL)"
        for name in REQUIRED_FIELDS
    )
    typed_df = _parsed(requests_df, ["traffic"], field_names).selectExpr(
        "*",
        *map(_cast_field_expr, field_names),
        f"if(payload IS NULL, {_EMPTY_STRING_ARRAY}, array_compact(array({missing_fields_sql}))) AS missing_fields",
    )
    validated_df = typed_df.selectExpr(
        "*",
        f"""CASE WHEN payload IS NULL THEN 'bad_json'
                 WHEN size(missing_fields) > 0 THEN 'missing_fields'
                 WHEN {_has_invalid_value_expr(field_names)} THEN 'bad_value' END AS reason""",
    )
    return _select_outcome_columns(
        validated_df, "live", POST_DEFAULTS, "missing_fields"
    )


def process_flow_requests(requests_df: DataFrame, model: Classifier) -> DataFrame:
    """Process both sample and posted flows, and union their outcomes."""
    return process_sample_requests(requests_df, model).unionByName(
        process_post_requests(requests_df).drop("missing_fields")
    )


def score_with_rule_fallback(
    requests_df: DataFrame, model: Classifier, flood_packets_per_s: float = 1000
) -> DataFrame:
    """Score each sample flow with the model, falling back to a packet rate threshold if its features are invalid."""
    scored_df = model.classify(validate_features(requests_df, ["analyze"])).selectExpr(
        "*",
        f"{_finite_number_expr('flow_duration')} AS seconds",
        f"if(seconds > 0, {_finite_number_expr('packet_count')} / seconds, NULL) AS packets_per_s",
    )
    label_expr = f"if(reason IS NULL, predicted_label, int(packets_per_s >= {literal(flood_packets_per_s)}))"
    return scored_df.selectExpr(
        "request_id",
        "CASE WHEN reason IS NULL THEN 'model' WHEN packets_per_s IS NULL THEN 'none' ELSE 'rule' END AS decided_by",
        "packets_per_s",
        *prediction_exprs(label_expr),
    )
