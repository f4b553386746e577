from floodsift.sources import csv_tree


def collect_csv_lines(spark, directory) -> list[tuple]:
    return sorted(map(tuple, csv_tree.read_csv_lines(spark, str(directory)).collect()))


def test_hidden_files_are_copied_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_tree, "copy_file", None)
    names = [".b.csv", "_a.csv", "_é [1] {x},*%20+#?.csv"]
    for name in names:
        (tmp_path / name).write_bytes(b"\xff" + name.encode())
    assert [(path, line) for path, _, line in collect_csv_lines(spark, tmp_path)] == [
        (name, b"\xff" + name.encode()) for name in names
    ]


def test_hidden_files_are_read_when_executors_cannot_access_storage(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(
        csv_tree, "resolved", lambda spark, path: f"unknown://store{path}"
    )
    (tmp_path / "_a.csv").write_text("x")
    assert [(path, line) for path, _, line in collect_csv_lines(spark, tmp_path)] == [
        ("_a.csv", b"x")
    ]
    assert "Tasks could not copy _a.csv" in caplog.text
