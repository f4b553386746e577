"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from floodsift.errors import UnusableInput
from floodsift.functions.sql import quote_identifier
from floodsift.operators.sketches import find_frequent_values
from floodsift.session import get_core_count, get_split_count
from floodsift.sources.storage import materialize
from floodsift.sources.tables import create_local_dataframe

BROADCAST_LIMIT_BYTES = 32 << 20


def _variable_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return (
            f"coalesce(4L * octet_length(to_json({quote_identifier(field.name)})), 0)"
        )
    return "0"


class Lookup:
    """A table with at most one row per join key. Its size is estimated once to choose a join strategy."""

    def __init__(self, df: DataFrame, stored: bool = False):
        """Set ``stored`` to skip materialization when ``df`` is read directly from files and is cheap to rescan."""
        self.rows = df if stored else materialize(df)
        fields = self.rows.schema.fields
        row_size_expr = " + ".join(
            [f"{8 * len(fields) + 8}L", *map(_variable_size_expr, fields)]
        )
        self.count, size_bytes = self.rows.selectExpr(
            "count(*)", f"coalesce(sum({row_size_expr}), 0)"
        ).first()
        self.is_small = size_bytes <= BROADCAST_LIMIT_BYTES

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small. Use for joins on keys that cannot be skewed."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to this table, using a broadcast join if the table is small and a salted join otherwise.

        ``spread_by`` is the column hashed to derive the salt and should vary within a key. Hot keys get salt
        buckets in proportion to their frequency, which limits row replication to roughly the task count.
        """
        if self.is_small:
            return df.join(self.hinted(), list(join_keys), how)
        return self.salted_join(df, join_keys, spread_by, how)

    def salted_join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to this table with hot keys salted, regardless of the table's size."""
        salt_plan = _SaltPlan(df, join_keys)
        return (
            salt_plan.apply(df, f"pmod(xxhash64({spread_by}), salts)")
            .join(
                salt_plan.apply(self.rows, "explode(sequence(0, salts - 1))"),
                [*join_keys, "salt"],
                how,
            )
            .drop("salt")
        )


class _SaltPlan:
    """The number of salt buckets for each hot key. A key is hot if it would make up a quarter of a task's rows."""

    def __init__(self, df: DataFrame, join_keys: Sequence[str]):
        self.key_hash = f"xxhash64({', '.join(join_keys)})"
        num_splits = get_split_count(df.sparkSession)
        hot_keys_df = find_frequent_values(
            df, self.key_hash, share=1 / num_splits, error=0.5 / num_splits
        )
        salt_counts = hot_keys_df.selectExpr(
            "value", f"ceil(estimate / total * {num_splits})"
        ).collect()
        self.salts = create_local_dataframe(
            df.sparkSession, salt_counts, "key_hash BIGINT, salts BIGINT"
        )

    def apply(self, df: DataFrame, salt: str) -> DataFrame:
        joined_df = df.selectExpr("*", f"{self.key_hash} AS key_hash").join(
            broadcast(self.salts), "key_hash", "left"
        )
        return joined_df.fillna({"salts": 1}).selectExpr(
            "* EXCEPT (key_hash, salts)", f"{salt} AS salt"
        )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``UnusableInput`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise UnusableInput(f"There are more than {limit:,} {description}.")
    return rows


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions to parallelize expensive per-row work. Large inputs are unchanged."""
    num_cores = get_core_count(df.sparkSession)
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
