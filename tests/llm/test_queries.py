"""Test the corpus jobs and pipeline on sample tables, empty tables and synthetic cases."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starforge.llm import queries, queries_sql
from starforge.llm.corpus import step
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    require_data_dir,
    to_sorted_tuples,
    run_sql,
    create_session_with_conf,
)

EXPECTED_RESULT_SQL = {
    queries.repeated_passages: queries_sql.DEDUPLICATED_WORDS_SQL,
    queries.similar_documents: queries_sql.JACCARD_GROUPS_SQL,
    queries.similar_vectors: queries_sql.COSINE_GROUPS_SQL,
}
JOBS = [corpus_pipeline.run, *queries.JOBS]


def write_tables(folder, **tables: list[dict]) -> str:
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{require_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory) -> Iterator[dict[object, Future]]:
    """Yield a future per job for its result on empty tables, run concurrently to use idle cores."""
    folder = write_tables(tmp_path_factory.mktemp("empty-corpus"))
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: pool.submit(
                lambda job: to_sorted_tuples(
                    job(create_session_with_conf(spark, {}), folder)
                ),
                job,
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_no_rows_for_empty_tables(on_empty_tables, job):
    assert on_empty_tables[job].result() == []


@pytest.mark.parametrize("job", EXPECTED_RESULT_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job):
    folder = require_data_dir("sf0.001")
    assert_same_rows(job(spark, folder), run_sql(EXPECTED_RESULT_SQL[job], folder))


@pytest.mark.parametrize(
    ("job", "table", "is_right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.99),
    ],
)
def test_held_out_accuracy(spark, job, table, is_right, least):
    folder = require_data_dir("sf0.1")
    eval_df = (
        job(spark, folder)
        .filter("held_out")
        .join(queries.read(spark, folder, table), "doc_id")
    )
    assert eval_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # All text is synthetic; "grobnak" is a placeholder for an insult.
    clean = {n: generate_text(n, 120) for n in range(100)}
    passage = generate_text(500, 60)
    toxic = {n: f"{generate_text(n, 50)} grobnak" for n in range(100, 130)}
    no_language = {200: None, 201: "", 202: "12 34"}
    duplicates = {300: clean[0], 301: apply_random_edits(clean[1], 0, 1)}
    with_passage = {
        400: f"{generate_text(400, 90)}\n{passage}",
        401: f"{passage}\n{generate_text(401, 90)}",
    }
    passage_only = {402: passage}
    texts = clean | toxic | no_language | duplicates | with_passage | passage_only
    folder = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "lang": "aa"}
            for doc_id, text in texts.items()
        ],
        labels=[{"doc_id": doc_id, "toxic": int(doc_id in toxic)} for doc_id in texts],
    )
    docs_df = queries.read(spark, folder, "documents")
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )

    *filters, pack = (stage for _, stage in corpus_pipeline.STAGES)
    remaining_ids = set(texts)
    columns = docs_df.columns
    for stage, to_remove in zip(
        filters, [toxic, no_language, duplicates, passage_only], strict=True
    ):
        docs_df, remaining_ids = step(
            stage(spark, docs_df, folder)
        ), remaining_ids - set(to_remove)
        assert docs_df.columns == columns
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)

    rows = {row.doc_id: row for row in docs_df.collect()}
    assert {
        row[name] for row in rows.values() for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}
    assert (rows[401].text, rows[401].n_chars) == (
        generate_text(401, 90),
        len(generate_text(401, 90)),
    )
    assert all(
        row.text == texts[doc_id] for doc_id, row in rows.items() if doc_id != 401
    )
    assert {
        row.doc_id for row in pack(spark, docs_df, folder).collect()
    } == remaining_ids
