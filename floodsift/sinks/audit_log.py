"""JSON Lines audit log of model inputs and predictions. Packet payloads are never logged."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from floodsift.functions.sql import literal, quote_identifier
from floodsift.functions.times import format_iso_timestamp
from floodsift.schemas import FLOW_KEY, MODEL_FEATURE_NAMES, column_name
from floodsift.sources.storage import exists, list_names, write_atomically

AUDIT_SCHEMA_VERSION = "1"

_FEATURE_ALIASES_SQL = ", ".join(
    f"{column_name(name)} AS {quote_identifier(name)}" for name in MODEL_FEATURE_NAMES
)
_FEATURE_TYPES = ", ".join(
    f"{quote_identifier(name)}: DOUBLE" for name in MODEL_FEATURE_NAMES
)

# Audit fields in output order, each mapped to its data type and its SQL expression over an analyzed flow.
AUDIT_FIELDS = {
    "audit_schema_version": ("STRING", literal(AUDIT_SCHEMA_VERSION)),
    "capture_timestamp_utc": (
        "STRING",
        f"concat({format_iso_timestamp('current_timestamp()')}, '+00:00')",
    ),
    "flow_id": ("STRING", "flow_id"),
    "source_ip": ("STRING", "source_ip"),
    "destination_ip": ("STRING", "destination_ip"),
    "source_port": ("INT", "source_port"),
    "destination_port": ("INT", "destination_port"),
    "protocol": ("STRING", "protocol"),
    "packet_count": ("BIGINT", "packet_count"),
    "flow_duration_s": ("DOUBLE", "flow_duration"),
    "source_type": ("STRING", "'live'"),
    "prediction": ("STRING", "prediction"),
    "confidence": ("DOUBLE", "confidence"),
    "risk_level": ("STRING", "risk_level"),
    "features": (f"STRUCT<{_FEATURE_TYPES}>", f"struct({_FEATURE_ALIASES_SQL})"),
}


class AuditLog:
    """An audit log stored as one subfolder per write. Nothing is written when it is disabled."""

    def __init__(self, spark: SparkSession, folder: str, enabled: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.enabled = enabled

    def append(self, analyzed_df: DataFrame, batch_name: str | None = None) -> None:
        """Append one line per analyzed flow. The write is idempotent when ``batch_name`` is given."""
        path = f"{self.folder}/lines-{batch_name or uuid.uuid4().hex}"
        if self.enabled and not exists(self.spark, path):
            audit_df = analyzed_df.selectExpr(
                *(f"{expr} AS {field}" for field, (_, expr) in AUDIT_FIELDS.items())
            )
            writer = audit_df.write.options(
                ignoreNullFields=False, writeNonAsciiCharacterAsCodePoint=True
            )
            write_atomically(self.spark, path, writer.json)

    def read(self) -> DataFrame:
        """Return one row per log line, with the features flattened into columns."""
        schema = ", ".join(
            f"{field} {data_type}" for field, (data_type, _) in AUDIT_FIELDS.items()
        )
        paths = [
            f"{self.folder}/lines-{name}"
            for name in list_names(self.spark, self.folder, "lines-")
        ]
        return self.spark.read.json(paths, schema).selectExpr(
            *FLOW_KEY,
            "audit_schema_version",
            "capture_timestamp_utc",
            "flow_id",
            "packet_count",
            "flow_duration_s",
            "source_type",
            "prediction",
            "risk_level",
            "confidence",
            *(
                f"features.{quote_identifier(name)} AS {column_name(name)}"
                for name in MODEL_FEATURE_NAMES
            ),
        )
