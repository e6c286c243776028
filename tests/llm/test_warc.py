"""WARC round-trip tests and reader tests on handcrafted files. All pages and corrupt records are synthetic."""

import gzip
import hashlib
from base64 import b32encode

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankcast.llm.warc import index_records, read_archives, write_archives
from rankcast.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    encode_chunked,
    extract_http_payload,
)
from tests.llm.texts import random_text
from tests.support import assert_same_rows, collect_sorted_rows, table

PAGES = [
    *(
        (
            page_id,
            f"http://example.org/{page_id}",
            random_text(page_id % 15, page_id % 15 * 40),
        )
        for page_id in range(1, 30)
    ),
    (
        40,
        "http://example.org/framing",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00漢",
    ),
    (41, None, None),
    (42, "http://example.org/long", random_text("long", 40_000)),
    (None, "http://example.org/nameless", random_text(3, 120)),
    *[(43, "http://example.org/twice", random_text("twice", 300))] * 2,
]


def make_pages_df(spark, rows):
    return table(spark, "page_id long, url string, html string", rows).repartition(3)


def make_warc_record(block, **headers):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return f"WARC/1.0\r\n{header_lines}content-type: application/http\r\ncontent-length: {len(block)}\r\n\r\n{block}\r\n\r\n"


def segments(origin_id, message, total=None):
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": origin_id}
    return [
        make_warc_record(
            message[:30], Type="response", Record_ID=origin_id, Segment_Number=1
        ),
        *(
            make_warc_record(
                message[number + 28], **continuation_headers, Segment_Number=number
            )
            for number in range(2, 12)
        ),
        make_warc_record(
            message[40:],
            **continuation_headers,
            Segment_Number=12,
            Segment_Total_Length=total or len(message),
        ),
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 1000])
def test_pages_round_trip_when_segmented_across_files(
    spark, tmp_path, min_revisit_bytes
):
    archive_dir = str(tmp_path / "archives")
    size_options = {"segment_bytes": 700, "chunk_bytes": 99, "file_bytes": 20_000}
    write_archives(
        make_pages_df(spark, PAGES), archive_dir, min_revisit_bytes, **size_options
    )
    files = list(tmp_path.glob("archives/*.warc.gz"))
    assert len(files) > 10 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )

    expected_index, expected_responses = [], []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = page_id != original_id and len(payload) >= min_revisit_bytes
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_original_id = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        expected_index.append(
            (page_id, len(payload), digest, *type_and_original_id, None)
        )
        expected_responses += [] if is_revisit else [(url, payload)]
    records_df = read_archives(spark, archive_dir)
    assert_same_rows(
        records_df.filter("record_type = 'response'")
        .select("url", "payload")
        .collect(),
        expected_responses,
    )
    index_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id",
        "problem",
    )
    assert_same_rows(
        index_records(records_df).select(*index_columns).collect(), expected_index
    )


def test_escapes_url_to_prevent_header_injection(spark, tmp_path):
    write_archives(
        make_pages_df(spark, [(1, "http://a/\r\nWARC-Type: revisit", "text")]),
        str(tmp_path / "archives"),
    )
    records_df = read_archives(spark, str(tmp_path / "archives"))
    assert collect_sorted_rows(records_df, "record_type", "url") == [
        ("response", "http://a/%0D%0AWARC-Type: revisit")
    ]


def test_reader_reassembles_segments_and_reports_corrupt_records(spark, tmp_path):
    message = "HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    message += "3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nX: y\r\n\r\n"
    raw_records = [
        *segments("whole", message),
        segments("whole", message)[4],
        *segments("gap", message)[:5],
        *segments("gap", message)[6:],
        *segments("headless", message)[1:],
        *segments("endless", message)[:-1],
        *segments("length", message, total=7),
        *segments("framing", message.replace("A\r", "B\r")),
        make_warc_record(
            "HTTP/1.1 200 OK\r\n\r\nplain", Type="response", Record_ID="plain"
        ),
        make_warc_record(
            "HTTP/1.1 200 OK\r\n\r\nx",
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        "".join(raw_records[::-2]).encode()
        + make_warc_record("cut off", Type="response").encode()[:-8]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress("".join(raw_records[-2::-2]).encode())
    )
    truncated_record, *records = collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    )
    assert truncated_record[2].endswith("a.warc: truncated record")
    assert records == [
        ("digest", None, "wrong payload digest"),
        ("endless", None, "missing or conflicting segments"),
        ("framing", None, "broken chunk framing"),
        ("gap", None, "missing or conflicting segments"),
        ("headless", None, "missing or conflicting segments"),
        ("length", None, "wrong total length"),
        ("plain", b"plain", None),
        ("whole", b"abc0123456789", None),
    ]


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_bytes):
    message = HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_bytes)
    assert extract_http_payload(message) == payload
    with pytest.raises(ValueError):
        extract_http_payload(message[:-5])
