"""Test that streaming matches a single batch run after interruptions, replays and incremental input."""

import os

import pytest

from starforge import files
from starforge.sources.tables import BatchTable
from starforge.streaming import jobs
from tests.awkward_tables import generate_edge_case_tables, write_table
from tests.support import SimulatedInterruption, to_sorted_tuples

TABLES = generate_edge_case_tables(seed=1)
SORTED_RECORDS = sorted(
    TABLES["property_records"], key=lambda record: record["record_seq"]
)
STREAMING_JOB_INPUTS = {
    jobs.stream_land_responses: ("api_responses", TABLES["api_responses"]),
    jobs.stream_insert_first_seen: ("property_records", SORTED_RECORDS),
    jobs.stream_upsert_latest: ("property_records", TABLES["property_records"]),
    jobs.stream_maintain_star: ("property_records", SORTED_RECORDS),
    jobs.stream_daily_quality: ("property_records", TABLES["property_records"]),
}


def test_compaction_limits_active_directories_despite_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchTable, "TIER", 3)
    table = BatchTable(spark, str(tmp_path), "id bigint", ["id"])
    original_move = files.move

    def interrupt_archiving(source: str, target: str) -> None:
        if "_merged" in target and source.endswith("7"):
            raise SimulatedInterruption
        original_move(source, target)

    for batch_id in range(20):
        if batch_id == 9:
            with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
                patch.setattr(files, "move", interrupt_archiving)
                table.compact_before(batch_id)
        table.compact_before(batch_id)
        table.add_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert len(files.list_visible_names(table.path)) == 4
    assert sorted(to_sorted_tuples(table.read())) == [(row_id,) for row_id in range(20)]
