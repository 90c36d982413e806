"""Tests for HTTP extraction and landing. Requests are mocked; URLs and credentials are fake."""

import io
import json
import urllib.error
import urllib.request
import urllib.response

import pytest

from starforge.errors import ExtractError
from starforge.plans.extract import build_page_requests, parse_inferred_records
from starforge.sources import http, landing
from starforge.specs import to_ddl
from tests.awkward_tables import write_tables
from tests.support import (
    create_df,
    physical_plan,
    to_sorted_tuples,
    create_session_with_conf,
)

# Dummy token for tests; not a real credential.
HEADERS = {"Authorization": "made-up-token"}
REQUEST = {"request_id": 1, "url": "https://records.example/all"}


def create_responses_df(spark, *responses: tuple):
    rows = [
        (request_id, "", None, status, body) for request_id, status, body in responses
    ]
    return create_df(spark, to_ddl(http.RESPONSE_COLUMNS), rows)


def test_page_requests_include_limit_and_offset(spark):
    assert to_sorted_tuples(
        build_page_requests(spark, "https://records.example/?skip={offset}", 2)
    ) == [
        (1, "https://records.example/?skip=0&limit=100000"),
        (2, "https://records.example/?skip=100000&limit=100000"),
    ]


def test_credentials_are_sent_but_not_forwarded_on_redirect(monkeypatch):
    def mock_urlopen(request, timeout):
        assert (
            request.unredirected_hdrs.items() >= HEADERS.items() and not request.headers
        )
        return urllib.response.addinfourl(
            io.BytesIO('["é"]'.encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert http.http_get(REQUEST, HEADERS, 1) == (200, '["é"]'.encode())


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (
            urllib.error.HTTPError("", 401, "", {}, io.BytesIO(b"denied")),
            (401, b"denied"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch, error, reply):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http.http_get(REQUEST, HEADERS, 1) == reply


def test_rejects_non_http_urls():
    with pytest.raises(ValueError, match="http"):
        http.http_get({"request_id": 1, "url": "file:///records.json"}, HEADERS, 1)


def test_retries_transient_failures_and_does_not_refetch_on_later_actions(
    spark, tmp_path
):
    statuses = {1: [200], 2: [429, None, 200], 3: [401], 4: [500, 502, 503]}

    def transport(request, headers, timeout):
        request_id = request["request_id"]
        attempt = len(list(tmp_path.glob(f"{request_id}-*")))
        (tmp_path / f"{request_id}-{attempt}").touch()
        return statuses[request_id][attempt], "[]"

    requests_df = build_page_requests(spark, REQUEST["url"], len(statuses))
    policy = http.FetchPolicy(connections=2, first_pause_seconds=0)
    responses_df = http.fetch_responses(requests_df, HEADERS, policy, transport)
    for _ in range(2):
        assert to_sorted_tuples(responses_df["request_id", "status_code"]) == [
            (1, 200),
            (2, 200),
            (3, 401),
            (4, 503),
        ]
    assert len(list(tmp_path.iterdir())) == sum(map(len, statuses.values()))
    assert HEADERS["Authorization"] not in physical_plan(responses_df)


def test_lands_only_complete_arrays_with_status_200(spark, tmp_path):
    record = {"id": "a", "nested": {"z": [1.5, None], "a": 'say "é"'}}
    body = json.dumps([7, record, {}], indent=2)
    responses_df = create_responses_df(
        spark,
        (9, 200, body),
        (9, 200, body),
        (1, 206, body),
        (2, 200, body[:-1]),
        (3, 200, "[{}]"),
    )
    landed_rows = (
        landing.land_responses(responses_df, f"{tmp_path}/landing")
        .orderBy("record_no")
        .collect()
    )
    assert [(row.record_no, row.request_id, row.element_no) for row in landed_rows] == [
        (1, 3, 1),
        (2, 9, 2),
        (3, 9, 3),
    ]
    assert json.loads(landed_rows[1].record_json) == record
    failed_df = landing.read_failed(spark, f"{tmp_path}/landing")[
        "request_id", "outcome", "body"
    ]
    assert to_sorted_tuples(failed_df) == [
        (1, "failed", body),
        (2, "unreadable", body[:-1]),
    ]


def test_landing_is_overwritten_unless_strict_extract_fails(spark, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    landing.land_responses(create_responses_df(spark, (1, 200, "[{}]")), landing_dir)
    next_batch_df = create_responses_df(spark, (2, 200, "[{}]"), (3, None, None))
    with pytest.raises(ExtractError, match="request 3"):
        landing.land_responses(next_batch_df, landing_dir, strict=True)
    assert to_sorted_tuples(
        landing.read_landed(spark, landing_dir).select("request_id")
    ) == [(1,)]
    assert to_sorted_tuples(
        landing.land_responses(next_batch_df, landing_dir).select("request_id")
    ) == [(2,)]


def test_empty_file_is_reported_as_unreadable_and_keeps_its_request_id(spark, tmp_path):
    for name, text in {"a b+%.json": "[{}]", "b.json": "", "c.json": "[]"}.items():
        (tmp_path / name).write_text(text)
    parsed_df = landing.parse_responses(landing.read_json_arrays(spark, str(tmp_path)))
    outcomes = to_sorted_tuples(parsed_df.select("request_id", "outcome"))
    assert outcomes == [(1, "landed"), (2, "unreadable"), (3, "landed")]


@pytest.mark.parametrize("session", ["spark", "huge"])
def test_input_files_are_scanned_once_and_landed_in_path_order(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    # Synthetic data: duplicate and null ids, plus empty, truncated and undecodable files.
    contents = [
        b'[{"id": "a"}, 7, {"id": null}]',
        b"",
        b'[{"id": "a"}]',
        b"[{",
        b"\xff",
        b"[]",
    ] * 5
    (tmp_path / "in").mkdir()
    paths = [tmp_path / "in" / f"{n:02d} %20+#?.json" for n in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    files_df = landing.read_json_arrays(spark, f"{tmp_path}/in")
    assert physical_plan(files_df).count("FileScan binaryFile") == 1

    landed_df = landing.land_responses(files_df, f"{tmp_path}/out", sliced=True)
    positions = [
        (n + file_no, element_no)
        for n in range(0, 30, 6)
        for file_no, element_no in [(1, 1), (1, 3), (3, 1)]
    ]
    numbered_df = landed_df.orderBy("record_no").select(
        "request_id", "element_no", "record_no"
    )
    assert numbered_df.collect() == [
        (*position, record_no) for record_no, position in enumerate(positions, 1)
    ]
    failed_df = landing.read_failed(spark, f"{tmp_path}/out").select(
        "request_id", "url"
    )
    assert sorted(to_sorted_tuples(failed_df)) == [
        (n + 1, f"file:{path}") for n, path in enumerate(paths) if n % 6 in (1, 3, 4)
    ]


def test_input_files_are_partitioned_by_advisory_partition_size(spark, tmp_path):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    for file_no in range(2 * num_partitions):
        (tmp_path / f"{file_no}.json").write_text("[]".ljust(512))
    conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": str(4 * num_partitions),
    }
    files_df = landing.read_json_arrays(
        create_session_with_conf(spark, conf), str(tmp_path)
    )
    assert files_df.rdd.getNumPartitions() == num_partitions


def test_empty_directory_lands_no_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    files_df = landing.read_json_arrays(spark, f"{tmp_path}/in")
    assert landing.land_responses(files_df, f"{tmp_path}/out", sliced=True).isEmpty()


def test_schema_is_inferred_from_all_records(spark, tmp_path):
    bodies = [
        '[{"zip": "02134", "beds": 2, "odd": 1, "a.\\"b`": true}, 7]',
        '[{"odd": "x", "hoa": {"fee": 9}, "Zip": null, "beds": 2.5, "request_id": "own"}]',
        '[{"cut": "off"',
    ]
    responses = [
        {"request_id": n, "status_code": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    records_df = parse_inferred_records(
        spark, write_tables(tmp_path, {"api_responses": responses * 2})
    )
    assert records_df.orderBy("request_id").toArrow().to_pydict() == {
        "request_id": [0, 1],
        "element_no": [1, 1],
        "Zip": [None, None],
        'a."b`': [True, None],
        "beds": [2.0, 2.5],
        "hoa": [None, '{"fee":9}'],
        "odd": ["1", "x"],
        "request_id_2": [None, "own"],
        "zip_2": ["02134", None],
    }


def test_empty_input_infers_no_columns(spark, tmp_path):
    records_df = parse_inferred_records(spark, write_tables(tmp_path, {}))
    assert records_df.columns == ["request_id", "element_no"] and records_df.isEmpty()
