"""Jobs that read, profile and clean raw labeled CSV exports.

Each job reads the data folder's ``flow_csv_lines`` table. If that table does not exist, the folder
is read as a directory tree of CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import raw_profile
from floodsift.operators.raw_csv import (
    RawExports,
    take_first_rows_per_file,
    with_cells,
    with_labels,
)
from floodsift.operators.raw_dataset import CleanDataset, draw_training_sample
from floodsift.operators.sampling import DEFAULT_SEED
from floodsift.session import run_concurrently
from floodsift.sources.csv_tree import list_csv_files, read_csv_lines
from floodsift.sources.storage import (
    exists,
    materialize,
    resolve_output_folder,
    write_atomically,
    write_json_document,
)
from floodsift.sources.tables import read_table, table_path


def _has_line_table(spark: SparkSession, data_dir: str) -> bool:
    return exists(spark, table_path(data_dir, "flow_csv_lines"))


def open_exports(
    spark: SparkSession, data_dir: str, skip_unreadable: bool = False
) -> RawExports:
    """Load raw exports from the ``flow_csv_lines`` table, or from a directory tree of CSV files."""
    if _has_line_table(spark, data_dir):
        return RawExports(read_table(spark, data_dir, "flow_csv_lines"))
    return RawExports(read_csv_lines(spark, data_dir, skip_unreadable))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exports' data rows into cells and assign each row a binary label."""
    exports = open_exports(spark, data_dir)
    exports.warn_about_unlabeled_files()
    labeled_df = with_labels(with_cells(exports.labeled_lines()))
    return labeled_df.select("file_path", "line_no", "cells", "raw_label", "label")


def raw_file_heads(spark: SparkSession, data_dir: str, rows: int = 2000) -> DataFrame:
    """Return the first data rows of each export as a preview."""
    preview_df = take_first_rows_per_file(
        open_exports(spark, data_dir).body_lines().filter("is_row"), rows
    )
    return with_cells(preview_df).selectExpr(
        "file_path", "int(row_no) AS row_no", "line_no", "cells"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, finite, infinite and text cells per export and column, and infer the column's type."""
    return raw_profile.profile_raw_columns(open_exports(spark, data_dir))


def raw_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw labels per export and overall, distinguishing benign labels from attack types."""
    return raw_profile.compute_label_distribution(open_exports(spark, data_dir))


def profile_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each export and write the profiles and a summary as JSON. Unreadable files are listed in the report."""
    profile = raw_profile.ExportProfile(
        open_exports(spark, data_dir, skip_unreadable=True)
    )
    file_listing = (
        None if _has_line_table(spark, data_dir) else list_csv_files(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output, "profile")
    files_df, previews_df, _ = run_concurrently(
        spark,
        [
            lambda: materialize(profile.files()),
            profile.previews,
            lambda: write_atomically(
                spark, f"{folder}/summary", profile.summary().write.json
            ),
        ],
    )
    details_df = profile.columns().join(previews_df, "file_path", "left")
    write_atomically(
        spark,
        f"{folder}/files",
        raw_profile.build_file_reports(files_df, details_df, file_listing).write.json,
    )
    return files_df


def preprocess_raw_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exports as one cleaned numeric table with a report, and return the table in long format.

    The table is written as ``labeled_flows``, so the output folder can be used as input to the training jobs.
    """
    dataset = CleanDataset(open_exports(spark, data_dir))
    return dataset.long_form(
        dataset.write(resolve_output_folder(spark, output, "dataset"))
    )


def preprocess_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what preprocessing reads, skips, drops and repairs, without writing the dataset."""
    return CleanDataset(open_exports(spark, data_dir)).report()


def sample_raw_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    per_file: int = 100_000,
    per_class: int = 50_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a shuffled sample capped per class, then clean and write it, imputing with the sample's own medians."""
    exports = open_exports(spark, data_dir)
    sample, classes = draw_training_sample(exports, per_file, per_class, seed)
    folder = resolve_output_folder(spark, output, "sample")
    if sample.count:
        write_atomically(
            spark,
            table_path(folder, "labeled_flows"),
            CleanDataset(exports, sample).table().write.parquet,
        )
    write_json_document(spark, f"{folder}/report.json", {"classes": classes})
    return sample.rows
