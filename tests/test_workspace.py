from types import SimpleNamespace

import pytest

from recordlake import workspace
from recordlake.filesystem import Files, TempDirectory
from tests.builders import frame


def make_stub_session(master, settings):
    """Return a minimal SparkSession stub that records the checkpoint directory set on it."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_session_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        workspace.get_shared_folder(session)
        == session.sparkContext.folder
        == "hdfs:///shared"
    )


def test_only_local_session_falls_back_to_temp_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "Files", lambda _: Files(spark))
    assert workspace.get_shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", {}))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first, second = (workspace.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second and first.startswith(workspace.get_shared_folder(spark))


def test_temp_directory_removes_only_its_own_entries(spark, tmp_path):
    (tmp_path / "work").mkdir()
    temp_dir = TempDirectory(spark, str(tmp_path), "work")
    for name in ("goes", "stays"):
        temp_dir.write_text(f"{temp_dir.path}/{name}/file", "")
    temp_dir.remove_entries({"goes", "../work", str(tmp_path / "work"), "", "."})
    assert temp_dir.names(temp_dir.path) == ["stays"] and (tmp_path / "work").exists()


def test_move_rejects_existing_destination(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Files(spark).move(workspace.create_scratch_folder(spark, "test"), str(tmp_path))


def test_pin_and_measure_counts_bytes_of_variable_length_values(spark):
    df = frame(
        spark,
        "n int, text string, list array<string>",
        [(1, "é" * 500, ["x" * 500]), (2, None, None)],
    )
    result = workspace.pin_and_measure(df)
    assert result.n_rows == 2 and 1_500 < result.n_bytes < 1_600
    empty_result = workspace.pin_and_measure(
        df.groupBy("n").count().filter("count > 1")
    )
    assert (empty_result.n_rows, empty_result.n_bytes) == (0, 0)
