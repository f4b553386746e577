"""Reference implementation of JSON request validation and processing, using Python's ``json`` parser."""

import json
import math
import re
from decimal import ROUND_HALF_EVEN, Decimal

from floodsift.schemas import MODEL_FEATURE_NAMES, MODEL_FEATURES, RECORD_COLUMNS
from tests.support.plain_flows import ReferenceModel, is_finite
from tests.support.tables import read_rows

_MAX_FIELD_LENGTHS = {
    "source_ip": 45,
    "destination_ip": 45,
    "prediction": 50,
    "protocol": 20,
    "risk_level": 20,
}
_FLOW_FIELDS = RECORD_COLUMNS[1:8]


def parse_number(text: str) -> float | None:
    text = text.strip()
    try:
        return float(text) if text.isascii() and "_" not in text else None
    except ValueError:
        return None


def is_integer_text(text: str) -> bool:
    return bool(re.fullmatch("[+-]?[0-9]+", text.strip()))


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def coerce_number(value) -> float | None:
    return (
        parse_number(value)
        if isinstance(value, str)
        else value if isinstance(value, float) else None
    )


def load_requests(data_dir: str, *endpoints: str) -> list[dict]:
    requests_by_id = {
        row["request_id"]: row
        for row in read_rows(data_dir, "api_requests")
        if row["endpoint"] in endpoints
    }
    return [
        row | {"payload": parse_json_object(row["body"])}
        for row in requests_by_id.values()
    ]


def extract_features(payload: dict) -> dict:
    fields = (
        payload["features"] if isinstance(payload.get("features"), dict) else payload
    )
    return {
        name: float(value) if isinstance(value, bool) else value
        for name, value in fields.items()
    }


def validate_features(payload: dict | None) -> dict:
    def build_rejection(reason: str, *bad_features: str) -> dict:
        return {"reason": reason, "bad_features": list(bad_features)} | dict.fromkeys(
            MODEL_FEATURES
        )

    if payload is None:
        return build_rejection("bad_json")
    raw_features = extract_features(payload)
    if missing := [name for name in MODEL_FEATURE_NAMES if name not in raw_features]:
        return build_rejection("missing", *missing)
    parsed_features = {
        name: coerce_number(raw_features[name]) for name in MODEL_FEATURE_NAMES
    }
    for name, number in parsed_features.items():
        if number is None:
            return build_rejection(
                "null" if raw_features[name] is None else "not_numeric", name
            )
        if not math.isfinite(number):
            return build_rejection("nan" if math.isnan(number) else "infinite", name)
    return {"reason": None, "bad_features": []} | dict(
        zip(MODEL_FEATURES, parsed_features.values())
    )


def predict_response(features: dict, model: ReferenceModel) -> dict:
    if features["reason"]:
        return dict.fromkeys(["prediction", "risk_level", "confidence"])
    result = model.verdict(features)
    confidence = Decimal(repr(result["confidence"])).quantize(
        Decimal("0.0001"), ROUND_HALF_EVEN
    )
    return {
        "prediction": result["prediction"],
        "risk_level": result["risk_level"],
        "confidence": float(confidence),
    }


def _coerce_field_value(name: str, value):
    if name in _MAX_FIELD_LENGTHS:
        return (
            value
            if isinstance(value, str) and len(value) <= _MAX_FIELD_LENGTHS[name]
            else None
        )
    number = coerce_number(value)
    if not is_finite(number):
        return None
    if name in ("flow_duration", "confidence"):
        return number
    can_cast_to_int = not isinstance(value, str) or is_integer_text(value)
    return int(number) if can_cast_to_int and -(2**31) <= int(number) < 2**31 else None


def _build_outcome(
    request: dict, reason: str | None, fields: tuple = (), **defaults
) -> dict:
    parsed_fields = {
        name: _coerce_field_value(name, value)
        for name in fields
        if (value := request["payload"].get(name)) is not None
    }
    reason = reason or ("bad_value" if None in parsed_fields.values() else None)
    record = dict.fromkeys(RECORD_COLUMNS)
    if not reason:
        record |= (
            {"created_at": request["received_at"], "protocol": "TCP"}
            | defaults
            | parsed_fields
        )
    alert_created = not reason and (
        record["prediction"].lower() == "ddos" or record["risk_level"].lower() == "high"
    )
    return {
        "request_id": request["request_id"],
        "reason": reason,
        **record,
        "alert_created": alert_created,
    }


def post_outcomes(data_dir: str) -> list[dict]:
    outcomes = []
    for request in load_requests(data_dir, "traffic"):
        if request["payload"] is None:
            outcomes.append(
                _build_outcome(request, "bad_json") | {"missing_fields": []}
            )
            continue
        required = ("source_ip", "destination_ip", "prediction", "risk_level")
        missing = [name for name in required if request["payload"].get(name) is None]
        outcome = _build_outcome(
            request,
            "missing_fields" if missing else None,
            RECORD_COLUMNS[1:-1],
            source_type="live",
        )
        outcomes.append(outcome | {"missing_fields": missing})
    return outcomes


def sample_outcomes(data_dir: str) -> list[dict]:
    model, outcomes = ReferenceModel(data_dir), []
    defaults = {
        "source_ip": "127.0.0.1",
        "destination_ip": "10.0.0.1",
        "source_type": "sample",
    }
    for request in load_requests(data_dir, "analyze"):
        features = validate_features(request["payload"])
        fields = () if features["reason"] else _FLOW_FIELDS
        outcomes.append(
            _build_outcome(
                request,
                features["reason"],
                fields,
                **defaults,
                **predict_response(features, model),
            )
        )
    return outcomes
