"""Test staged CSV round trips, per-file headers, and parsing parity with Python's csv module."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from starforge.functions.csv_text import split_cells, split_lines
from starforge.plans import staging
from starforge.sources import csv_files
from tests.awkward_tables import FREE_TEXT, write_tables
from tests.support import (
    SimulatedInterruption,
    evaluate_column_function,
    create_df,
    to_sorted_tuples,
)

SCHEMA = "id string, note string, hoa string"
INPUT_ROWS = [(f"{index:02d}", text, "x") for index, text in enumerate(FREE_TEXT)]
EXPECTED_ROWS = [(key, text or None, hoa) for key, text, hoa in INPUT_ROWS]


@pytest.fixture
def staged(spark, tmp_path) -> str:
    path = f"{tmp_path}/fact"
    csv_files.write_csv(create_df(spark, SCHEMA, INPUT_ROWS), path)
    return path


def never_called():
    raise SimulatedInterruption


def test_round_trip_preserves_arbitrary_text(spark, staged):
    assert to_sorted_tuples(csv_files.read_csv(spark, staged)) == EXPECTED_ROWS


def test_round_trip_preserves_rows_with_only_empty_cells(spark, tmp_path):
    csv_files.write_csv(
        create_df(spark, "only string", [(None,), ("",)]), f"{tmp_path}/blank"
    )
    assert to_sorted_tuples(csv_files.read_csv(spark, f"{tmp_path}/blank")) == [
        (None,),
        (None,),
    ]


def test_drop_columns_in_place_preserves_rows_and_is_idempotent(spark, staged):
    csv_files.drop_columns(spark, staged, ["hoa"])
    rewritten_df = csv_files.read_csv(spark, staged)
    csv_files.drop_columns(spark, staged, ["hoa"])
    assert set(csv_files.read_csv(spark, staged).inputFiles()) == set(
        rewritten_df.inputFiles()
    )
    assert to_sorted_tuples(rewritten_df) == [row[:2] for row in EXPECTED_ROWS]


def test_failed_rewrite_preserves_existing_data(spark, staged):
    with pytest.raises(Exception, match="made to fail"):
        failing_col = F.raise_error("made to fail").cast("string")
        csv_files.rewrite_csv(
            spark, staged, lambda df: df.withColumn("hoa", failing_col)
        )
    assert to_sorted_tuples(csv_files.read_csv(spark, staged)) == EXPECTED_ROWS


def test_complete_dataset_is_not_recomputed_or_rewritten(spark, staged):
    assert not csv_files.write_csv_if_absent(never_called, staged)
    df, found = csv_files.read_csv_or_fallback(spark, staged, never_called)
    assert found and to_sorted_tuples(df) == EXPECTED_ROWS


def test_partially_written_dataset_is_treated_as_absent(spark, tmp_path):
    (tmp_path / "fact").mkdir()
    (tmp_path / "fact/part-0.csv").write_text("id\nhalf")
    path = f"{tmp_path}/fact"
    computed_df = create_df(spark, "id string", [("whole",)])
    assert csv_files.read_csv_or_fallback(spark, path, lambda: computed_df) == (
        computed_df,
        False,
    )
    assert csv_files.write_csv_if_absent(lambda: computed_df, path)
    assert to_sorted_tuples(csv_files.read_csv(spark, path)) == [("whole",)]


def test_unreadable_dataset_raises_instead_of_falling_back(spark, staged, tmp_path):
    (tmp_path / "fact/part-x.csv").write_text("other,header,names\n1,2,3\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv_or_fallback(spark, staged, never_called)[0].collect()


def test_resume_staging_writes_only_missing_datasets(spark, awkward_dir, tmp_path):
    staging_dir = tmp_path / "staging"
    expected_counts = dict(
        staging.transform_and_stage(spark, awkward_dir, str(staging_dir))[
            "dataset", "n_rows"
        ].collect()
    )
    (staging_dir / "dim_sale/_SUCCESS").unlink()
    resumed = staging.resume_staging(spark, awkward_dir, str(staging_dir)).collect()
    assert {row.dataset for row in resumed if row.origin != "kept"} == {"dim_sale"}
    assert {row.dataset: row.n_rows for row in resumed} == expected_counts


def test_types_are_inferred_after_nulling_missing_value_tokens(spark, tmp_path):
    (tmp_path / "typed.csv").write_text(
        "a,b.c,flag,word,none\n1,2,TRUE,x,NaN\nn/a,2.5,,7,\n"
    )
    typed_df = csv_files.read_typed_csv(spark, f"{tmp_path}/typed.csv")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert to_sorted_tuples(typed_df) == [
        (1, 2.0, True, "x", None),
        (None, 2.5, None, "7", None),
    ]


def test_infers_single_schema_across_files_with_different_headers(spark, tmp_path):
    texts = [
        'id,bedrooms,lotSize\r\n007, 3 ,NULL\r\n"a,b"',
        "LOTSIZE,id\n\n1e3,n/a\n",
        "",
    ]
    fact_files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    typed_df = staging.read_csv_typed(
        spark, write_tables(tmp_path, {"fact_csv_files": fact_files})
    )
    actual_df = typed_df.orderBy("file_id", "row_no").select(
        "id", "bedrooms", "lotsize"
    )
    assert [dtype for _, dtype in actual_df.dtypes] == ["string", "bigint", "double"]
    assert actual_df.collect() == [
        ("007", 3, None),
        ("a,b", None, None),
        (None, None, 1000.0),
    ]


def test_splitting_matches_python_csv_module(spark):
    rng = random.Random(0)

    def generate_cell() -> str:
        return "".join(rng.choices('a ,"\\\n\ré', k=rng.randrange(5)))

    def to_csv_text(rows: list[list[str]]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerows(
            rows
        )
        return buffer.getvalue()

    tables = [
        [[generate_cell() for _ in range(rng.randint(1, 4))] for _ in range(4)]
        for _ in range(300)
    ]
    tables.append([['long "cell"\n' * 100_000], ["many"] * 20_000])
    texts = map(to_csv_text, tables)
    assert (
        evaluate_column_function(
            spark, lambda raw: F.transform(split_lines(raw), split_cells), texts
        )
        == tables
    )
