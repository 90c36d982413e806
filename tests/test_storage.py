"""Test atomic directory and table writes, and cleanup of scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from starforge import files
from starforge.sources.tables import AppendTable, KeyedTable, replace_partitioned
from starforge.workspace import (
    run_concurrently,
    materialize,
    scratch_path,
    short_lived_steps,
)
from tests.support import (
    SimulatedInterruption,
    create_df,
    to_sorted_tuples,
    create_session_with_conf,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_text_writer(text: str) -> files.Writer:
    def write(path: str) -> None:
        Path(path).mkdir(parents=True)
        Path(path, "content").write_text(text)

    return write


def test_replace_folder_retains_previous_version(tmp_path):
    for text in ("old", "new"):
        files.replace_folder(f"{tmp_path}/data", make_text_writer(text))
    assert (tmp_path / "data/content").read_text() == "new"
    assert [path.read_text() for path in tmp_path.glob("_data.versions/*/content")] == [
        "old"
    ]


@pytest.mark.parametrize(
    ("renames_done", "survivor"), [(0, "old"), (1, "new"), (2, "new")]
)
def test_replace_folder_recovers_from_interruption_at_any_rename(
    tmp_path, monkeypatch, renames_done, survivor
):
    path = f"{tmp_path}/data"
    original_move = files.move
    allowed_renames = iter(range(renames_done))

    def move_or_interrupt(source: str, target: str) -> None:
        if next(allowed_renames, None) is None:
            raise SimulatedInterruption
        original_move(source, target)

    files.replace_folder(path, make_text_writer("old"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "move", move_or_interrupt)
        files.replace_folder(path, make_text_writer("new"))
    files.finish_replacement(path)
    assert Path(path, "content").read_text() == survivor


def test_append_is_idempotent_and_commits_only_after_audit_passes(spark, tmp_path):
    def fail_audit(written_df):
        raise SimulatedInterruption

    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    with pytest.raises(SimulatedInterruption):
        table.append(spark.range(9), "second", audit=fail_audit)
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def test_keyed_table_keeps_latest_rows_across_replays_and_snapshots(spark, tmp_path):
    schema, expected = "key string, value int", {}
    table = KeyedTable(
        spark, str(tmp_path), create_df(spark, schema, []).schema, ["key"]
    )
    for version in (0, 1, 1, 2, 2, 3):
        changes = {None: version, f"key {version % 3}": version}
        table.merge(create_df(spark, schema, changes.items()), version)
        expected |= changes
        assert sorted(table.read().collect(), key=lambda row: str(row[0])) == sorted(
            expected.items(), key=lambda row: str(row[0])
        )
    assert list(tmp_path.glob("*-snapshot"))


def test_partitioned_export_overwrites_all_existing_partitions(spark, tmp_path):
    schema = "state string, id int"
    export_dir = tmp_path / "export"
    replace_partitioned(
        create_df(spark, schema, [("gone", 1)]), str(export_dir), "state", "id"
    )
    exported_df = replace_partitioned(
        create_df(spark, schema, [("07", 2)]), str(export_dir), "state", "id"
    )
    assert to_sorted_tuples(exported_df) == [("07", 2)]
    assert [path.name for path in export_dir.glob("state=*")] == ["state=07"]


def test_scratch_path_is_under_session_checkpoint_dir(spark, tmp_path):
    session = create_session_with_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(scratch_path(session, "label")).is_relative_to(tmp_path)


def test_short_lived_steps_cleans_up_only_files_materialized_in_scope(spark):
    def materialize_file(n_rows: int) -> Path:
        return Path(urlparse(materialize(spark.range(n_rows)).inputFiles()[0]).path)

    retained_path = materialize_file(1)
    with short_lived_steps(spark):
        temp_paths = run_concurrently(spark, materialize_file, [1, 2])
        assert all(path.exists() for path in temp_paths)
    assert not any(path.exists() for path in temp_paths)
    assert retained_path.exists() and materialize_file(1).exists()
