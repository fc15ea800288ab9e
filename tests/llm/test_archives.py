"""Tests for ARC parsing and WARC conversion. All captures are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import gzip
from hashlib import sha1
from io import BytesIO

import pytest

from chatlake.llm.arc import ArcRecord, CorruptSpan, read_arc
from chatlake.llm.archive_files import list_archives
from chatlake.llm.archives import (
    convert_arc_to_warc,
    http_header,
    index_arc,
    read_warc_files,
)
from chatlake.llm.warc import read_warc
from tests.support import assert_same_rows, frame

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    error: int = 0,
) -> bytes:
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} text/html {v2_fields}{len(block) + error}\n".encode()
        + block
        + b"\n"
    )


def description(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc",
        b"%d 0 Example\nURL IP-address Archive-date\n" % version,
        version,
    )


def read(data: bytes) -> list:
    return [
        record.reason if isinstance(record, CorruptSpan) else record.fields["url"]
        for record in read_arc(BytesIO(data))
    ]


def test_parses_v1_and_v2_headers_and_splits_records_by_length():
    nested_record = make_arc_record("http://inner.example/", b"looks like a record")
    data = description(2) + make_arc_record("http://a.example/a b", nested_record, 2)
    data += description(1) + make_arc_record("dns:b", b"", date="199611041421")
    _, v2_record, _, v1_record = read_arc(BytesIO(data))
    assert (v2_record.version, v2_record.offset, v2_record.block) == (
        2,
        len(description(2)),
        nested_record,
    )
    assert (v2_record.fields["url"], v2_record.fields["result_code"]) == (
        "http://a.example/a b",
        "200",
    )
    assert v2_record.fields["content_type"] == "text/html"
    assert (v1_record.version, v1_record.block, v1_record.captured.isoformat()) == (
        1,
        b"",
        "1996-11-04T14:21:00+00:00",
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (make_arc_record("x:1", b"abc\ndef", 2, error=-2), "wrong length"),
        (make_arc_record("x:1", b"abc", 2, error=9), "wrong length"),
        (make_arc_record("x:1", b"abc", 2, error=9999), "wrong length"),
        (make_arc_record("x:1", b"abc", 2, error=10**12), "impossible length"),
        (make_arc_record("x:1", b"abc", 2, "19961304142103"), "impossible date"),
        (make_arc_record("x:1", b"abc", 1), "no version 2 header"),
    ],
)
def test_reader_recovers_after_corrupt_record(damaged, reason):
    assert read(description(2) + damaged + make_arc_record("x:2", b"next", 2))[1:] == [
        reason,
        "x:2",
    ]


def test_reads_complete_records_from_truncated_gzip():
    members = map(
        gzip.compress,
        [
            description(1),
            make_arc_record("x:1", b"one"),
            make_arc_record("x:2", bytes(range(256))),
        ],
    )
    records = list(read_arc(gzip.GzipFile(fileobj=BytesIO(b"".join(members)[:-60]))))
    assert list(map(type, records)) == [ArcRecord, ArcRecord, CorruptSpan]


def test_conversion_preserves_captures_and_deduplicates_large_payloads(spark, tmp_path):
    large = b"L" * 1000
    small = b"s" * 999
    huge = bytes(range(256)) * 20_000
    arc_dir = tmp_path / "old crawl 100%"
    arc_dir.mkdir()
    (arc_dir / "empty.arc").write_bytes(description(1))
    (arc_dir / "a.arc").write_bytes(
        description(1)
        + make_arc_record(
            "http://a.example/late", HTTP_HEADER + large, date="20010101000000"
        )
        + make_arc_record("http://a.example/é 1", HTTP_HEADER + small) * 2
        + b"noise\n"
        + make_arc_record("dns:a.example", large)
    )
    v2_records = [
        description(2),
        *(
            make_arc_record(f"http://b.example/{len(body)}", HTTP_HEADER + body, 2)
            for body in (large, huge, b"")
        ),
    ]
    (arc_dir / "b.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))

    files_df = list_archives(spark, str(arc_dir))
    assert index_arc(files_df).select("damage").dropna().collect() == [
        ("no version 1 header",)
    ]
    dirty_files_df = files_df.union(files_df).union(
        frame(spark, "path string", [(None,)])
    )
    manifest_df = convert_arc_to_warc(dirty_files_df, str(tmp_path / "warc"))
    assert_same_rows(
        manifest_df.drop("source", "path").collect(), [(1, 0, 0), (5, 1, 1), (4, 0, 0)]
    )

    records = read_warc_files(list_archives(spark, str(tmp_path / "warc")))
    records = records.withColumn("type", http_header("content-TYPE")).collect()
    assert all(row.intact for row in records)
    assert len({row.record_id for row in records}) == 10
    url_by_id = {row.record_id: row.url for row in records}
    assert_same_rows(
        [
            (
                row.url,
                row.record_type,
                row.payload,
                url_by_id.get(row.refers_to),
                row.type,
            )
            for row in records
            if row.url
        ],
        [
            (
                "http://a.example/late",
                "revisit",
                b"",
                "http://b.example/1000",
                "text/html",
            ),
            *[("http://a.example/é%201", "response", small, None, "text/html")] * 2,
            ("dns:a.example", "resource", large, None, None),
            *(
                (f"http://b.example/{len(body)}", "response", body, None, "text/html")
                for body in (large, huge, b"")
            ),
        ],
    )
    assert [row.payload_digest for row in records if row.refers_to] == [
        sha1(large).hexdigest()
    ]

    (warc_path,) = (tmp_path / "warc").glob("a-*.warc.gz")
    (warcinfo, _), (revisit, block), *_ = read_warc(
        BytesIO(gzip.decompress(warc_path.read_bytes()))
    )
    assert (revisit["warc-date"], revisit["warc-refers-to-date"]) == (
        "2001-01-01T00:00:00Z",
        "1996-11-04T14:21:03Z",
    )
    assert (revisit["warc-warcinfo-id"], revisit["warc-ip-address"]) == (
        warcinfo["warc-record-id"],
        "192.0.2.7",
    )
    assert block == HTTP_HEADER


def test_conversion_handles_empty_input_and_rejects_existing_target(spark, tmp_path):
    empty_df = frame(spark, "path string, offset string", [])
    assert convert_arc_to_warc(empty_df, str(tmp_path / "warc")).collect() == []
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(empty_df, str(tmp_path / "warc"))
