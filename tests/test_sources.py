"""Tests for response parsing, the landing zone and the REST source, using synthetic data."""

import io
import json
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from ledgerspark.errors import IngestError
from ledgerspark.plans.bronze import ingest
from ledgerspark.plans.refresh import StageFailedError, refresh
from ledgerspark.sources import rest
from ledgerspark.sources.envelopes import parse_responses
from ledgerspark.sources.landing import (
    validate_responses,
    land_responses,
    read_landed_responses,
)
from ledgerspark.sources.pages import page_source_from_log, scan_pages
from ledgerspark.sources.rest import PagedService, live_source
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.made_up import make_page_body, response, responses

META = '"meta": {"total-pages": 2}'

# Synthetic response bodies, most of them intentionally malformed.
EXPECTED_VERDICTS = {
    f'{{"data": [], {META}}}': "good",
    f'\n {{{META},\n"links": [1], "data": [{{"a": {{"b": 1}}}}, {{}}]}}\r\n': "good",
    '{"data": [], "meta": {"total-pages": "0"}}': "good",
    "": "bad_json",
    "7": "bad_json",
    '""': "bad_json",
    f'[{{"data": [], {META}}}]': "bad_json",
    f'{{"data": [], {META}': "bad_json",
    f'{{"data": [], {META}}} x': "bad_json",
    f'{{"data": [], {META}}}{{}}': "bad_json",
    f'{{"data": [], {META}}}], "closed": true}}': "bad_json",
    f'{{"data": [], {META}}}], "more": [1': "bad_json",
    f'{{"data": [], {META},}}': "bad_json",
    f"{{'data': [], {META}}}": "bad_json",
    f'{{"data": [{{"a": NaN}}], {META}}}': "bad_json",
    f'{{"data": [{{"a": "line\nbreak"}}], {META}}}': "bad_json",
    f'{{"data": [{{"a": "bad \\x escape"}}], {META}}}': "bad_json",
    f'{{"data": [{{"a": 01}}], {META}}}': "bad_json",
    f'{{"data": 5, {META}, "links": [}}': "bad_json",
    "{}": "no_data",
    f'{{"data": null, {META}}}': "no_data",
    f'{{"data": "[]", {META}}}': "no_data",
    f'{{"data": "", {META}}}': "no_data",
    f'{{"data": [[]], {META}}}': "no_data",
    f'{{"data": [""], {META}}}': "no_data",
    f'{{"DATA": [], {META}}}': "no_data",
    '{"data": []}': "no_page_count",
    '{"data": [], "meta": [{"total-pages": 1}]}': "no_page_count",
    '{"data": [], "meta": {"Total-Pages": 1}}': "no_page_count",
    '{"data": [], "meta": {"total-pages": true}}': "no_page_count",
    '{"data": [], "meta": {"total-pages": [1]}}': "no_page_count",
}


def reference_verdict(body):
    try:
        page = json.loads(body)
    except ValueError:
        return "bad_json"
    match page:
        case {"data": list(data), **others} if all(
            isinstance(record, dict) for record in data
        ):
            total = others.get("meta", {}).get("total-pages", -1)
            return "good" if total >= 0 and total == int(total) else "no_page_count"
        case dict():
            return "no_data"
    return "bad_json"


def make_recording_transport(
    log_file, total_pages=3, failing_page=None, times_out=False
):
    def transport(url, timeout):
        params = {
            name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        with open(log_file, "a") as log:
            log.write(json.dumps({**params, "timeout": timeout}) + "\n")
        if params["page_number"] == failing_page:
            if times_out:
                raise TimeoutError
            return 503, None
        return 200, json.dumps({"data": [params], "meta": {"total-pages": total_pages}})

    return transport


@pytest.fixture
def addresses(spark):
    return spark.sql(
        "SELECT 'east' source_name, 'outlays' endpoint, 'https://api.invalid/o' url"
    )


@pytest.mark.parametrize("skim", [False, True])
def test_parse_responses_assigns_expected_verdicts(spark, skim):
    log_df = spark.createDataFrame(
        responses(response(*args) for args in enumerate(EXPECTED_VERDICTS))
    )
    actual = collect_sorted_rows(
        parse_responses(log_df.coalesce(1), skim), "response_body", "verdict"
    )
    assert dict(actual) == EXPECTED_VERDICTS


@pytest.mark.parametrize("skim", [False, True])
def test_verdicts_match_python_parser_for_truncations_and_single_char_edits(
    spark, skim
):
    valid_body = '{"data": [{"a": "x\\"", "b": 12}, {}], "links": [null], "meta": {"total-pages": 20}}'
    splits = [(valid_body[:i], valid_body[i:]) for i in range(len(valid_body) + 1)]
    edit_chars = ["", *'{}[]",:\\ \t\x00-.1n/']
    mutations = {
        a + char + b[skip:]
        for a, b in splits
        for char in edit_chars
        for skip in (0, 1, len(b))
    }
    log_df = spark.createDataFrame(
        responses(response(*args) for args in enumerate(mutations))
    )
    actual = collect_sorted_rows(
        parse_responses(log_df, skim), "response_body", "verdict"
    )
    assert [
        (body, verdict)
        for body, verdict in actual
        if verdict != reference_verdict(body)
    ] == []


def test_landing_is_lossless_and_quarantines_invalid_responses(spark, warehouse):
    truncated = '{"data": [{"a": "\u2028\x00\\ \U0001f600\r\n'
    log = responses(
        [
            response(1, make_page_body([{}])),
            *[response(2, truncated)] * 2,
            response(3, None),
        ]
    )
    land_responses(spark.createDataFrame(log), warehouse.path("landing"))
    landed_df = read_landed_responses(spark, warehouse.path("landing"))
    assert_tables_equal(landed_df.toArrow(), log)

    quarantine = warehouse.table("quarantine", "responses")
    assert validate_responses(landed_df, quarantine).count() == 3
    quarantined = collect_sorted_rows(
        quarantine.read(), "page_id", "response_body", "verdict"
    )
    assert quarantined == [(2, truncated, "bad_json"), (3, None, "bad_json")]


def test_large_bodies_are_loaded_or_quarantined(spark, warehouse):
    text = "x" * 21_000_000
    log = responses([response(1, make_page_body([{"note": text}])), response(2, text)])
    land_responses(spark.createDataFrame(log), warehouse.path("landing"))
    landed_df = read_landed_responses(spark, warehouse.path("landing"))
    quarantine = warehouse.table("quarantine", "responses")
    assert collect_sorted_rows(
        validate_responses(landed_df, quarantine), "verdict"
    ) == [("bad_json",), ("good",)]
    assert collect_sorted_rows(
        quarantine.read(), f"response_body = repeat('x', {len(text)})"
    ) == [(True,)]
    ingest(warehouse, page_source_from_log(landed_df), ["revenues"], [2024])
    assert collect_sorted_rows(warehouse.bronze("revenues").read(), "length(note)") == [
        (len(text),)
    ]


def test_scan_excludes_and_reports_incomplete_extracts(spark, warehouse):
    two_page_body = make_page_body([{}, {}], 2)
    log = [
        response(1, two_page_body, source="whole"),
        response(2, two_page_body, source="whole", page=2),
        response(3, two_page_body, source="whole", page=3),
        response(4, two_page_body, source="no tail"),
        response(5, two_page_body, source="no head", page=2),
        response(6, two_page_body, source="other year", year=2020),
    ]
    source = page_source_from_log(spark.createDataFrame(responses(log)))
    incomplete = warehouse.table("quality", "incomplete")
    pages_df = scan_pages(source, "revenues", [2024], incomplete)
    assert collect_sorted_rows(pages_df, "page_id", "records_before") == [
        (1, 0),
        (2, 2),
    ]
    reported = collect_sorted_rows(
        incomplete.read(), "source_name", "expected_pages", "received_pages"
    )
    assert reported == [("no head", 1, 0), ("no tail", 2, 1)]


def test_live_ingest_requests_each_page_once(warehouse, addresses, tmp_path):
    transport = make_recording_transport(tmp_path / "log")
    service = PagedService(page_size=50, pause=0, pages_per_wave=1, transport=transport)
    row_counts = ingest(
        warehouse, live_source(addresses, service), ["outlays"], [2024, 2023]
    )
    assert row_counts == {"outlays": 6}

    pages = [
        (f"record_fiscal_year:eq:{year}", page)
        for year in (2023, 2024)
        for page in "123"
    ]
    requests = [
        json.loads(line) for line in (tmp_path / "log").read_text().splitlines()
    ]
    assert sorted((req["filters"], req["page_number"]) for req in requests) == pages
    settings = {(req["page[size]"], req["sort"], req["timeout"]) for req in requests}
    assert settings == {("50", "record_date", 30)}
    bronze_rows = collect_sorted_rows(
        warehouse.bronze("outlays").read(), "arrival_seq", "filters", "page_number"
    )
    assert bronze_rows == [(seq, *page) for seq, page in enumerate(pages)]
    assert len(
        set(collect_sorted_rows(warehouse.bronze("outlays").read(), "_page_id"))
    ) == len(pages)


def test_requests_to_same_source_are_rate_limited(addresses, tmp_path):
    transport = make_recording_transport(tmp_path / "log", total_pages=2)
    source = live_source(addresses, PagedService(transport=transport))
    times = [
        time
        for (time,) in collect_sorted_rows(
            source(["outlays"], [2023, 2024]), "fetched_at"
        )
    ]
    assert len(times) == 4
    assert all(
        (later - earlier).total_seconds() >= 0.5
        for earlier, later in zip(times, times[1:])
    )


def test_rate_limit_does_not_block_other_sources(addresses, tmp_path):
    urls_df = addresses.selectExpr(
        "explode(array('a', 'b', 'c')) AS source_name", "endpoint", "url"
    )
    service = PagedService(
        tasks=1, transport=make_recording_transport(tmp_path / "log", total_pages=1)
    )
    fetched_df = live_source(urls_df, service)(["outlays"], [2023, 2024])
    times, sources = zip(*collect_sorted_rows(fetched_df, "fetched_at", "source_name"))
    assert "".join(sources) == "abcabc"
    assert all(
        (later - earlier).total_seconds() >= 0.5
        for earlier, later in zip(times, times[3:])
    )


@pytest.mark.parametrize(
    ("times_out", "message"), [(False, "HTTP 503"), (True, "No response")]
)
def test_failed_request_aborts_ingest_without_retry(
    spark, warehouse, addresses, tmp_path, times_out, message
):
    previous_version = warehouse.bronze("outlays").replace(spark.range(1))
    transport = make_recording_transport(
        tmp_path / "log", 2_000_000_000, "4", times_out
    )
    service = PagedService(pause=0, pages_per_wave=2, transport=transport)
    with pytest.raises(StageFailedError, match=f"Stage ingest failed: {message}"):
        refresh(warehouse, live_source(addresses, service), [2024])
    requests = [
        json.loads(line) for line in (tmp_path / "log").read_text().splitlines()
    ]
    assert [req["page_number"] for req in requests] == ["1", "2", "3", "4"]
    assert warehouse.bronze("outlays").latest() == previous_version


def test_page_count_overflow_is_rejected(addresses, tmp_path):
    service = PagedService(transport=make_recording_transport(tmp_path / "log", 10**15))
    with pytest.raises(IngestError, match="too many to number"):
        live_source(addresses, service)(["outlays"], [2024])


def test_page_url_merges_existing_query_params():
    url = PagedService().page_url(
        "https://api.invalid/x?format=json&sort=old&empty=", 2024, 2
    )
    params = parse_qs(urlsplit(url).query, keep_blank_values=True)
    assert (params["format"], params["empty"], params["sort"]) == (
        ["json"],
        [""],
        ["record_date"],
    )
    assert params["filters"] == ["record_fiscal_year:eq:2024"]


def test_default_transport_decodes_body(monkeypatch):
    class FakeResponse(io.BytesIO):
        status, headers = 200, Message()

    monkeypatch.setattr(
        rest, "urlopen", lambda url, timeout: FakeResponse(f"\xe9 {timeout}".encode())
    )
    assert PagedService().get("https://api.invalid") == (200, "\xe9 30.0", None)


@pytest.mark.parametrize(
    ("error", "message"),
    [
        (TimeoutError(), "No response"),
        (HTTPError("", 429, "", Message(), None), "HTTP 429"),
    ],
)
def test_default_transport_reports_failures(monkeypatch, error, message):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(rest, "urlopen", failing_urlopen)
    assert message in PagedService().get("https://api.invalid")[2]
