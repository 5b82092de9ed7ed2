"""Test WARC round trips, and revisit resolution against hand-computed and brute-force results.

All records are synthetic.
"""

import gzip
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import records, with_conflicting_columns
from tests.rows import at, make_dataframe, values
from tickfold.llm.revisits import canonical_url, resolve_revisits
from tickfold.llm.warc import read_records

PROFILES = "http://netpreserve.org/warc/1.1/revisit/"
MODIFIED = "Last-Modified: Mon, 05 Aug 2024 10:00:00 GMT"


def record(
    record_id, url, hour, status, *headers, body=b"", kind="response", fields=()
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    date = "never" if hour is None else f"{at(hours=hour):%Y-%m-%dT%H:%M:%SZ}"
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        f"warc-date: {date}",
        *([f"WARC-Target-URI: {url}"] if url else []),
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block


def revisit(record_id, url, hour, *headers, profile="server-not-modified"):
    fields = [f"WARC-Profile: {PROFILES}{profile}"]
    return record(record_id, url, hour, 304, *headers, kind="revisit", fields=fields)


def resolved(spark, raw_records: list[bytes | None]):
    records_df = make_dataframe(spark, "record binary", [(raw,) for raw in raw_records])
    return resolve_revisits(with_conflicting_columns(records_df))


@pytest.mark.parametrize(
    "limit", [1 << 20, 100, 0], ids=["loaded", "mixed", "streamed"]
)
def test_splits_plain_gzipped_and_corrupt_files_by_content_length(
    spark, tmp_path, limit
):
    nested_record = record("inner", "http://a/", 0, 200) + b"\r\n\r\n"
    raw_records = [
        record(n, "http://a/", n, 200, body=bytes(range(256)) + nested_record * n)
        for n in range(3)
    ]
    terminated_records = [raw + b"\r\n\r\n" for raw in raw_records]
    (tmp_path / "plain.warc").write_bytes(b"".join(terminated_records))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, terminated_records))
    )
    (tmp_path / "odd é %20#?.warc").write_bytes(terminated_records[0])
    (tmp_path / "cut.warc").write_bytes(b"".join(terminated_records)[:-20])
    (tmp_path / "other.txt").write_bytes(b"no archive")
    records_by_file = {}
    for row in records(read_records(spark, str(tmp_path), limit)):
        records_by_file.setdefault(row["path"].rpartition("/")[2], []).append(
            row["record"]
        )
    assert records_by_file == {
        "plain.warc": raw_records,
        "packed.warc.gz": raw_records,
        "odd é %20#?.warc": raw_records[:1],
        "cut.warc": [*raw_records[:2], None],
        "other.txt": [None],
    }


def test_streams_file_exceeding_binary_file_max_length(spark, tmp_path):
    raw_records = [
        record(n, "http://a/", n, 200, body=bytes([n]) * 3_000_000) for n in range(7)
    ]
    (tmp_path / "large.warc").write_bytes(b"\r\n\r\n".join(raw_records))
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1 << 20)
    assert [
        row["record"] for row in records(read_records(session, str(tmp_path), 1 << 20))
    ] == raw_records


def test_canonical_urls(spark):
    cases = [
        (None, None),
        (" dns:Example.org", "dns:Example.org"),
        (
            "HTTP://Example.ORG:80?b=2&utm_source=x&a=1#top",
            "http://example.org/?a=1&b=2",
        ),
        ("http://example.org:443/Path?utm_a=1", "http://example.org:443/Path"),
        ("https://example.org:443/é?", "https://example.org/é"),
    ]
    urls_df = make_dataframe(spark, "url string", [case[:1] for case in cases])
    assert values(urls_df.withColumn("canonical", canonical_url(col("url")))) == cases


def test_all_resolution_outcomes(spark):
    url = "http://a.test/é"
    large_body = b"\xff\r\n\r\n" * 400_000
    raw_records = [
        record("v1", url, 1, 200, 'ETag: "1"', MODIFIED, body=b"one"),
        record("v2-a", url, 10, 200, 'ETag: W/"2"', body=b"loses the tie"),
        *[record("v2-b", url, 10, 200, 'ETag: W/"2"', body=large_body)] * 2,
        record("error", url, 11, 503, body=b"down"),
        record("part", url, 12, 206, 'ETag: W/"2"', body=b"p"),
        record("marked", url, 13, 200, body=b"m", fields=["WARC-Truncated: length"]),
        record("cut", url, 14, 200, body=b"cut off")[:-3],
        record("empty", "http://b.test", 0, 200),
        revisit("a-early", url, 0, 'ETag: "1"'),
        revisit("b-same-time", url, 1, 'ETag: "1"'),
        *[revisit("c-strong", "HTTP://A.test:80/é#x", 2, 'etag: "1"')] * 2,
        revisit("d-weak", url, 3, 'ETag: W/"1"'),
        revisit("e-date", url, 4, MODIFIED),
        revisit("f-tag-beats-date", url, 5, 'ETag: "9"', MODIFIED),
        revisit("g-only-latest", url, 20, 'ETag: "1"'),
        revisit("h-strong-on-weak", url, 21, 'ETag: "2"'),
        revisit("i-past-failures", url, 22, 'ETag: W/"2"'),
        revisit("j-bare", "http://b.test/", 1),
        revisit("k-digest", url, 2, profile="identical-payload-digest"),
        revisit("l-no-url", None, 2),
        revisit("m-no-date", url, None),
        *[None, b"", b"\xff\xfe no record"],
    ]
    assert values(
        resolved(spark, raw_records), "record_id", "outcome", "original_id", "payload"
    ) == [
        ("a-early", "no_original", None, None),
        ("b-same-time", "no_original", None, None),
        *[("c-strong", "resolved", "v1", b"one")] * 2,
        ("d-weak", "resolved", "v1", b"one"),
        ("e-date", "resolved", "v1", b"one"),
        ("f-tag-beats-date", "validator_mismatch", "v1", None),
        ("g-only-latest", "validator_mismatch", "v2-b", None),
        ("h-strong-on-weak", "validator_mismatch", "v2-b", None),
        ("i-past-failures", "resolved", "v2-b", large_body),
        ("j-bare", "unvalidated", "empty", b""),
        ("k-digest", "other_profile", "v1", None),
        ("l-no-url", "malformed", None, None),
        ("m-no-date", "malformed", None, None),
    ]


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Type: text/html",
        "Content-Length: 3",
        "Vary: a",
        "Vary: b",
    ]
    original_headers += ["X-Hop: old", "X-Old: é"]
    revisit_headers = ["content-length: 0", "Connection: close, X-Hop", "X-Hop: new"]
    revisit_headers += ["VARY: c,\r\n\td", "Age: 5 "]
    raw_records = [
        record("a", "http://a/", 0, 200, *original_headers, body=b"one"),
        revisit("b", "http://a/", 1, *revisit_headers),
    ]
    (actual,) = records(resolved(spark, raw_records))
    assert actual["status"] == 200 and actual["original_date"] == at(hours=0)
    assert [f"{header['name']}: {header['value']}" for header in actual["headers"]] == [
        *original_headers[:2],
        *original_headers[4:],
        "VARY: c, d",
        "Age: 5",
    ]


def test_skewed_url_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    visits = [
        (
            f"{n:04d}",
            rng.choice(["hot", "hot", f"u{n % 40}"]),
            rng.randrange(500),
            n % 150 == 0,
        )
        for n in range(1500)
    ]
    raw_records = [
        (
            record(record_id, url, hour, 200, body=record_id.encode())
            if is_response
            else revisit(record_id, url, hour)
        )
        for record_id, url, hour, is_response in visits
    ]
    expected = []
    for record_id, url, hour, is_response in visits:
        candidates = [
            (h, n.encode())
            for n, u, h, has_body in visits
            if has_body and u == url and h < hour
        ]
        expected += (
            []
            if is_response
            else [(record_id, max(candidates)[1] if candidates else None)]
        )
    assert values(resolved(spark, raw_records), "record_id", "payload") == expected


def test_empty_table_returns_no_rows(spark):
    assert resolved(spark, []).isEmpty()
