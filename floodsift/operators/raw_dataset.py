"""Preprocessing of raw CSV exports into a single clean numeric dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from floodsift.errors import UnusableInput
from floodsift.functions.numbers import finite_or, is_finite, parse_number
from floodsift.functions.sql import literal, to_aliased_columns, quote_identifier
from floodsift.operators.joins import Lookup, collect_at_most
from floodsift.operators.quality import (
    NON_FEATURE_COLUMNS,
    ColumnProfile,
    profile_values,
)
from floodsift.operators.raw_csv import (
    RawExports,
    take_first_rows_per_file,
    with_cells,
    with_labels,
)
from floodsift.operators.sampling import sample_and_shuffle
from floodsift.schemas import column_name
from floodsift.session import run_concurrently
from floodsift.sources.storage import materialize, write_atomically
from floodsift.sources.tables import table_path

# Columns that identify a flow. They are excluded from the features because a model would overfit to them.
IDENTIFIER_COLUMNS = (
    "Unnamed: 0",
    "Flow ID",
    "Source IP",
    "Source Port",
    "Destination IP",
    "Destination Port",
    "Timestamp",
)

MAX_FEATURES = 10_000
MAX_RAW_LABELS = 100_000

_ATTACK_TYPE = "nullif(upper(raw_label), 'NAN') AS attack_type"


@dataclass(frozen=True)
class RawFeature:
    """A feature's header name, index in the parsed ``numbers`` array, output column name and profile."""

    name: str
    place: int
    column: str
    profile: ColumnProfile


def _collect_feature_names(exports: RawExports) -> list[str]:
    """Collect the feature names of all labeled files, ordered by their lowest index in any header."""
    names_df = (
        exports.files.rows.selectExpr(
            "label_place", "posexplode(column_names) AS (place, name)"
        )
        .filter(
            f"place != label_place AND NOT array_contains({literal(IDENTIFIER_COLUMNS)}, name)"
        )
        .groupBy("name")
        .agg(*to_aliased_columns(place="min(place)"))
        .select("place", "name")
    )
    return [
        row.name
        for row in sorted(
            collect_at_most(names_df, MAX_FEATURES, "different column names")
        )
    ]


def _make_unique_column_names(names: Sequence[str]) -> list[str]:
    used_names, columns = set(NON_FEATURE_COLUMNS), []
    for name in names:
        column = column_name(name).replace(".", "_").replace("`", "_")
        while not column or column in used_names:
            column += "_"
        used_names.add(column)
        columns.append(column)
    return columns


class CleanDataset:
    """The labeled rows of the exports, parsed into numeric features.

    Missing and infinite values are imputed with the feature's exact median. Columns are matched by name
    across files, and features with no finite values are dropped.
    """

    def __init__(self, exports: RawExports, sample: Lookup | None = None):
        """Parse the exports. If ``sample`` is given, keep only its rows, each with its ``shuffle_position``."""
        if not exports.files.count:
            raise UnusableInput("There is no CSV file to preprocess.")
        self.exports = exports
        self.row_columns = ["file_path", "line_no"] + (
            ["shuffle_position"] if sample else []
        )
        self.names = _collect_feature_names(exports)
        self.rows = materialize(self._parsed(self.names, sample))
        if self.rows.isEmpty():
            raise UnusableInput("The CSV files hold no labeled data row.")

    @cached_property
    def features(self) -> list[RawFeature]:
        """All features, profiled over all rows."""
        profiles = profile_values(
            self.rows, [f"numbers[{index}]" for index in range(len(self.names))]
        )
        feature_metadata = zip(
            self.names, _make_unique_column_names(self.names), profiles, strict=True
        )
        return [
            RawFeature(name, index, *rest)
            for index, (name, *rest) in enumerate(feature_metadata)
        ]

    @property
    def kept(self) -> list[RawFeature]:
        return [feature for feature in self.features if feature.profile.finite]

    def _parsed(self, feature_names: list[str], sample: Lookup | None) -> DataFrame:
        column_index_expr = (
            "nullif(int(array_position(column_names, name)) - 1, label_place)"
        )
        lines = self.exports.labeled_lines(
            places=f"transform(cast({literal(feature_names)} AS ARRAY<STRING>), name -> {column_index_expr})"
        )
        if sample:
            lines = lines.join(sample.hinted().drop("label"), ["file_path", "line_no"])
        numbers_expr = f"transform(transform(places, place -> get(cells, place)), cell -> {parse_number('cell')})"
        return with_labels(with_cells(lines)).selectExpr(
            *self.row_columns, "raw_label", "label", f"{numbers_expr} AS numbers"
        )

    def with_gaps(self) -> DataFrame:
        """Return the rows of :meth:`table` without dropping features or imputing values.

        Intended for jobs that fit those steps on a subset of the rows.
        """
        value_exprs = (
            f"numbers[{index}] AS {quote_identifier(name)}"
            for index, name in enumerate(_make_unique_column_names(self.names))
        )
        numbered_df = self.exports.with_row_ids(self.rows)
        return numbered_df.selectExpr(
            "row_id", *self.row_columns, *value_exprs, _ATTACK_TYPE, "label"
        )

    def table(self) -> DataFrame:
        """Return the dataset with ``row_id``, the retained features, ``attack_type``, ``label`` and ``imputed`` flags."""
        value_exprs = {feature: f"numbers[{feature.place}]" for feature in self.kept}
        indices_expr = (
            f"cast({literal([feature.place for feature in self.kept])} AS ARRAY<INT>)"
        )
        return self.exports.with_row_ids(self.rows).selectExpr(
            "row_id",
            *self.row_columns,
            *(
                f"{finite_or(expr, feature.profile.median)} AS {quote_identifier(feature.column)}"
                for feature, expr in value_exprs.items()
            ),
            _ATTACK_TYPE,
            "label",
            f"transform({indices_expr}, place -> {is_finite('numbers[place]')} IS NOT TRUE) AS imputed",
        )

    def write(self, output_dir: str) -> DataFrame:
        """Write the ``labeled_flows`` table and its ``report``, and return the table read back from storage."""
        spark = self.rows.sparkSession
        table_df = self.table()
        path = table_path(output_dir, "labeled_flows")
        run_concurrently(
            spark,
            [
                lambda: write_atomically(spark, path, table_df.write.parquet),
                lambda: write_atomically(
                    spark, f"{output_dir}/report", self.report().write.json
                ),
            ],
        )
        return spark.read.schema(table_df.schema).parquet(path)

    def long_form(self, table_df: DataFrame) -> DataFrame:
        """Unpivot the result of :meth:`table` to one row per data row and feature, using the header names."""
        names_expr = (
            f"cast({literal([feature.name for feature in self.kept])} AS ARRAY<STRING>)"
        )
        values_expr = f"cast(array({', '.join(quote_identifier(feature.column) for feature in self.kept)}) AS ARRAY<DOUBLE>)"
        return table_df.selectExpr(
            "file_path",
            "line_no",
            "imputed",
            "label",
            f"posexplode({values_expr}) AS (place, feature_value)",
        ).selectExpr(
            "file_path",
            "line_no",
            f"{names_expr}[place] AS feature",
            "feature_value",
            "imputed[place] AS imputed",
            "label",
        )

    def report(self) -> DataFrame:
        """Return a single-row summary of what was read, skipped, dropped and imputed."""
        row_flags_df = self.exports.body_lines().select("is_row")
        empty_features = sorted(
            feature.name for feature in self.features if not feature.profile.finite
        )
        labels = Lookup(self.rows.groupBy("label", "raw_label").count())
        if labels.count > MAX_RAW_LABELS:
            raise UnusableInput(
                f"There are {labels.count:,} different labels; is the label column the right one?"
            )
        counts_df = (
            row_flags_df.groupBy("is_row")
            .count()
            .unionByName(labels.rows, allowMissingColumns=True)
        )
        return counts_df.select(
            *to_aliased_columns(
                files_found=f"{self.exports.files.count}L",
                files_without_label=f"{self.exports.warn_about_unlabeled_files()}L",
                rows_read="sum(if(is_row, count, 0))",
                lines_skipped="sum(if(NOT is_row, count, 0))",
                rows_retained="sum(nvl2(label, count, 0))",
                benign_rows="sum(if(label = 0, count, 0))",
                ddos_rows="sum(if(label = 1, count, 0))",
                feature_count=str(len(self.kept)),
                empty_features=f"cast({literal(empty_features)} AS ARRAY<STRING>)",
                infinities_handled=f"{sum(feature.profile.infinite for feature in self.features)}L",
                gaps_filled=f"{sum(feature.profile.gaps for feature in self.kept)}L",
                raw_labels="sort_array(collect_list(raw_label))",
            )
        )


def draw_training_sample(
    exports: RawExports, per_file: int, per_class: int, seed: int
) -> tuple[Lookup, list[dict]]:
    """Draw a shuffled sample of at most ``per_class`` rows per class from the first ``per_file`` rows of each file.

    Return the sample and the eligible and sampled row counts for each class.
    """
    labeled_df = with_labels(with_cells(exports.labeled_lines())).select(
        "file_path", "line_no", "label"
    )
    eligible_df = materialize(
        take_first_rows_per_file(labeled_df, per_file).drop("row_no")
    )
    sample = Lookup(
        sample_and_shuffle(eligible_df, ["file_path", "line_no"], per_class, seed)
    )
    counts_df = (
        eligible_df.unionByName(sample.rows, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            *to_aliased_columns(
                rows_seen="count_if(shuffle_position IS NULL)",
                rows_kept="count(shuffle_position)",
            )
        )
    )
    return sample, [row.asDict() for row in sorted(counts_df.collect())]
