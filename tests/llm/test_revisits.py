"""Test that WARC revisit records resolve to the correct response. All records are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm import revisits
from halfstar.llm.bloom import may_match
from halfstar.llm.revisits import resolve_revisits
from halfstar.llm.warc import canonical_url, parse_records
from tests.llm.support import documents
from tests.support import assert_same_rows, get_executed_plan

PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def record(record_id, url, offset_seconds, status, *headers, body=b"", fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    block = block if status else b""
    type_headers = (
        ["WARC-Type: revisit", PROFILE_HEADER]
        if status in (304, None)
        else ["WARC-Type: response"]
    )
    date = (
        "never"
        if offset_seconds is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(0, offset_seconds)
    )
    warc_headers = [
        "WARC/1.0",
        *fields,
        *type_headers,
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
    ]
    warc_headers += [f"WARC-Date: {date}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(warc_headers).encode() + block + b"\r\n\r\n"


def parse_raw_records(spark, records):
    return parse_records(documents(spark, [[raw] for raw in records], "record BINARY"))


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTP://Example.ORG:80?b=2&utm_source=x&a=1#top>": "http://example.org/?a=1&b=2",
        "https://Me@example.org:443/Path/?gclid=1": "https://Me@example.org/Path/",
        "https://example.org:80/?utm=kept": "https://example.org:80/?utm=kept",
        "dns:Example.org": "dns:Example.org",
        " ": None,
        None: None,
    }
    urls_df = documents(spark, [[url] for url in expected], "url STRING")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_parsing_preserves_payload_bytes(spark):
    body = bytes(range(256)) * 4000 + b"\r\n\r\nend"
    full_record = record(
        "r", "http://a/é", 1, 200, "X-Long: a", "\tb: \xe9", "ETag:", body=body
    )
    rows = parse_raw_records(
        spark, [full_record, full_record[:-20], None, b"", b"\xff no record"]
    ).collect()
    (row,) = [row for row in rows if row.record_id and not row.is_truncated]
    assert (row.target_uri, row.http_status, row.payload) == ("http://a/é", 200, body)
    assert list(map(tuple, row.http_headers)) == [("X-Long", "a b: é"), ("ETag", "")]
    assert len(rows) == 5 and sum(row.is_truncated for row in rows) == 1


@pytest.mark.parametrize("require_validator", [False, True])
def test_cache_validators_determine_whether_payload_is_restored(
    spark, require_validator
):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "validated"),
        (['ETag: "1"'], ['ETag: W/"1"'], "validated"),
        (['ETag: W/"1"'], ['ETag: "1"'], "mismatch"),
        (
            ['ETag: "1"', LAST_MODIFIED_HEADER],
            ['ETag: "2"', LAST_MODIFIED_HEADER],
            "mismatch",
        ),
        (
            ['ETag: "1"', LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace(" 01", " 1")],
            "validated",
        ),
        (
            [LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace("2024", "2018")],
            "mismatch",
        ),
        ([LAST_MODIFIED_HEADER], ['ETag: "1"'], "unvalidated"),
    ]
    records, expected = [], []
    for i, (stored_headers, revisit_headers, resolution) in enumerate(cases):
        records.append(
            record("full", f"http://a/{i}", 1, 200, *stored_headers, body=b"page")
        )
        records.append(record(i, f"http://a/{i}", 2, 304, *revisit_headers))
        is_restored = (
            resolution == "validated"
            or resolution != "mismatch"
            and not require_validator
        )
        expected.append((str(i), resolution, b"page" if is_restored else None))
    result = resolve_revisits(parse_raw_records(spark, records), require_validator)
    assert_same_rows(result.select("record_id", "resolution", "payload"), expected)


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 4",
        "Link: a",
        "link: b",
        "Server: old",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "content-length: 0",
        "LINK: c",
        "Connection: close, X-Hop",
        "X-Hop: no",
        "Age: 1",
    ]
    records = [
        record(1, "http://a", 1, 200, *stored_headers),
        record(2, "HTTP://A/#x", 2, 304, *revisit_headers),
    ]
    name_collision_df = parse_raw_records(spark, records).withColumns(
        {"url": lit(1), "fresh": lit(1)}
    )
    headers = [
        ": ".join(header)
        for header in resolve_revisits(name_collision_df).first().http_headers
    ]
    assert headers == [
        "Content-Length: 4",
        "Server: old",
        "X-Hop: kept",
        "LINK: c",
        "Age: 1",
    ]


def test_revisits_resolve_to_latest_prior_full_response(spark, nothing_is_small):
    rng = random.Random(0)
    urls = ["", *[f"http://a/{page}" for page in range(12)], *["http://hot/"] * 12]
    statuses = [200, 200, 206, 404, 304, 304, None, "cut"]
    visits = [
        (
            f"{i:03}",
            rng.choice(urls),
            rng.choice([None, *range(40)]),
            rng.choice(statuses),
        )
        for i in range(400)
    ]
    visits += visits[:30]
    records = [
        (
            record(*visit[:3], 200, fields=["WARC-Truncated: length"])
            if visit[3] == "cut"
            else record(*visit, body=visit[0].encode())
        )
        for visit in visits
    ]
    full_responses = [
        (url, ts, record_id)
        for record_id, url, ts, status in visits
        if status == 200 and ts is not None
    ]
    expected = []
    for record_id, url, ts, status in visits:
        if status in (304, None):
            candidates = [
                resp
                for resp in full_responses
                if url and resp[0] == url and resp[1] < (ts or 0)
            ]
            original_id = max(candidates)[2] if candidates else None
            expected.append(
                (record_id, original_id, original_id and original_id.encode())
            )
    result = resolve_revisits(parse_raw_records(spark, [*records, None]))
    assert_same_rows(result.select("record_id", "original_id", "payload"), expected)


def test_only_restored_payloads_are_shuffled_and_none_are_materialized(
    spark, nothing_is_small, written_tables, monkeypatch
):
    records = [
        record(i, f"http://a/{i}", 1, 200, body=b"payload %d" % i) for i in range(1000)
    ]
    records += [
        record(7, "http://b/", 1, 200, body=b"payload under a repeated id"),
        records[7],
    ]
    records += [record("again", "http://a/7", 2, 304)] * 20
    filtered_dfs = []

    def may_match_spy(*args):
        filtered_dfs.append(may_match(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(revisits, "may_match", may_match_spy)
    result = resolve_revisits(parse_raw_records(spark, records))
    assert_same_rows(result.select("payload"), [[b"payload 7"]] * 20)
    assert_same_rows(filtered_dfs[0].select("payload"), [[b"payload 7"]] * 2)
    assert get_executed_plan(result).count("Exchange hashpartitioning(address") == 2
    assert not any("payload" in str(table.to_pydict()) for _, table in written_tables)


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
