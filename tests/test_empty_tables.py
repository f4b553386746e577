"""Verify that, on empty tables, every job returns its fixed rows, returns no rows or raises UnusableInput."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from floodsift.cli import JOBS, requires_only_data_dir
from floodsift.errors import UnusableInput
from tests.support.compare import collect_rows

FIXED_ROW_COUNTS = {
    "live_capture_run": 1,
    "live_feature_drift": 20,
    "backtest_detectors": 2,
    "dashboard_summary": 1,
    "ingest_to_dashboard": 1,
    "stream_dashboard_summary": 1,
    "traffic_breakdowns": 6,
    "threat_heatmap": 168,
    "dataset_guards": 6,
    "feature_quality": 33,
    "approx_feature_medians": 33,
    "evaluate_stored_models": 4,
    "forest_importance": 20,
}
REQUIRES_NONEMPTY_INPUT = {
    "preprocess_raw_dataset",
    "preprocess_report",
    "stratified_split",
    "fit_preprocessor",
    "apply_preprocessor",
    "stream_flood_alerts",
}
ORDINAL_COLUMNS = {"weekday", "hour_of_day", "importance_rank", "position"}


@pytest.fixture(scope="module")
def empty(awkward, tmp_path_factory) -> str:
    empty_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "model_nodes" else table.slice(0, 0),
            empty_dir / path.name,
        )
    return str(empty_dir)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if requires_only_data_dir(job)]
)
def test_job_on_empty_tables(spark, empty, name):
    if name in REQUIRES_NONEMPTY_INPUT or JOBS[name].__module__.endswith(
        ("training", "model_selection")
    ):
        with pytest.raises(UnusableInput):
            JOBS[name](spark, empty)
        return
    rows = collect_rows(JOBS[name](spark, empty))
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert not any(
        value
        for row in rows
        for column, value in row.items()
        if type(value) in (int, float) and column not in ORDINAL_COLUMNS
    )
