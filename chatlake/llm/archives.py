"""Convert legacy ARC archives to WARC, deduplicating large payloads, and read WARC archives as a DataFrame.

Conversion takes two passes. The first computes payload digests, from which Spark selects the canonical
record for each payload. The second rewrites each archive using its own list of revisits. Records are
streamed one at a time, and payloads are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    to_timestamp,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlake.llm import warc
from chatlake.llm.arc import DESCRIPTION_SCHEME, ArcRecord, CorruptSpan, read_arc
from chatlake.llm.archive_files import create_output_dir, open_archive, write_archive
from chatlake.llm.arrays import CHUNK_BYTES, CHUNK_ROWS
from chatlake.llm.tables import join_aggregate, store
from chatlake.session import get_shuffle_partitions

_CAPTURE_SCHEMA = "record_id string, url string, date string, http_head string, payload_bytes bigint, payload_digest string"
_ARC_INDEX_SCHEMA = (
    f"path string, offset bigint, version int, {_CAPTURE_SCHEMA}, damage string"
)
_WARC_RECORD_SCHEMA = f"path string, record_type string, {_CAPTURE_SCHEMA}, refers_to string, intact boolean, payload binary"
_MANIFEST_SCHEMA = (
    "source string, path string, n_records bigint, n_revisits bigint, n_damaged bigint"
)
_NULL_SENTINELS = ("", "-", "0.0.0.0", "no-type")


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract("http_head", rf"(?im)^\Q{name}\E:[ \t]*(.*?)[ \t]*$", 1), lit("")
    )


def index_arc(files: DataFrame) -> DataFrame:
    """Index the ARC files at ``path``: one row per record, plus one per corrupt span with the reason in ``damage``."""
    return _flat_map_files(_distinct_paths(files), _index_file, _ARC_INDEX_SCHEMA)


def convert_arc_to_warc(
    files: DataFrame,
    target: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    level: int = 1,
) -> DataFrame:
    """Convert each ARC file at ``path`` to a WARC file in the new directory ``target``, gzipped at ``level``.

    Filedesc records become warcinfo records, HTTP responses become response records, and all others become
    resource records. Record ids derive from the file path and offset, so task retries produce identical output.
    Among responses with identical payloads of at least ``min_revisit_bytes``, the one with the highest
    ``precedence`` keeps the payload and the rest become revisit records that reference it. ``precedence`` is an
    expression over the output of :func:`index_arc` and defaults to preferring the earliest capture. Nulls rank
    lowest, and ties are broken by record id.

    Returns a manifest with one row per ``source`` file: the output ``path`` and the counts of records, revisits
    and corrupt spans. Corrupt spans are skipped. Empty payloads are valid, and the maximum record size is 1 GiB.
    Null paths, duplicate paths and all other columns are ignored. Empty input produces an empty directory.
    """
    paths = store(_distinct_paths(files))
    folder = create_output_dir(files.sparkSession, target)
    rank = -unix_seconds(to_timestamp("date")) if precedence is None else precedence
    candidates = index_arc(paths).where(
        (col("http_head") != "") & (col("payload_bytes") >= min_revisit_bytes)
    )
    capture = struct(rank.alias("rank"), "record_id", "url", "date").alias("capture")
    candidates = store(
        candidates.select("path", "offset", "payload_digest", "payload_bytes", capture)
    )

    dedup_keys = ["payload_digest", "payload_bytes"]
    originals = candidates.groupBy(*dedup_keys).agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    )
    revisits = join_aggregate(
        candidates, originals.where("copies > 1"), dedup_keys
    ).where("capture.record_id != original.record_id")
    reference = struct("offset", "original.record_id", "original.url", "original.date")
    plan = paths.join(
        revisits.groupBy("path").agg(collect_list(reference).alias("revisits")),
        "path",
        "left",
    )
    return store(
        _flat_map_files(
            plan, partial(_convert_file, folder=folder, level=level), _MANIFEST_SCHEMA
        )
    )


def read_warc_files(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the WARC files at ``path`` into one row per record. ``payload`` is null unless ``payloads`` is true.

    ``payload_digest`` is a hex-encoded SHA-1. A revisit carries the digest but not the payload of the record
    it ``refers_to``. ``intact`` indicates whether the block matches its declared digest, if there is one.
    """
    return _flat_map_files(
        _distinct_paths(files),
        partial(_read_file, payloads=payloads),
        _WARC_RECORD_SCHEMA,
    )


def _distinct_paths(files: DataFrame) -> DataFrame:
    return files.select("path").where(isnotnull("path")).distinct()


def _flat_map_files(
    files: DataFrame, process_file: Callable[..., Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Repartition the files evenly, apply ``process_file`` to each, and emit the rows in bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(**file)
        ):
            buffered_rows.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if len(buffered_rows) >= CHUNK_ROWS or buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return files.repartition(get_shuffle_partitions(files.sparkSession)).mapInArrow(
        process_partition, schema_ddl
    )


def _record_id(path: str, offset: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{path}#{offset}')}>"


def _warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def _index_file(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for record in read_arc(stream):
            if isinstance(record, CorruptSpan):
                yield {"path": path, "offset": record.offset, "damage": record.reason}
                continue
            http_head, payload = warc.split_http_response(record.block)
            yield {
                "path": path,
                "offset": record.offset,
                "version": record.version,
                "record_id": _record_id(path, record.offset),
                "url": warc.escape_target_uri(record.fields["url"]),
                "date": _warc_date(record.captured),
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": sha1(payload).hexdigest(),
            }


def _convert_file(
    path: str, revisits: list[dict] | None, folder: str, level: int
) -> Iterator[dict]:
    originals = {revisit["offset"]: revisit for revisit in revisits or []}
    counts = Counter()
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{sha1(path.encode()).hexdigest()[:16]}.warc.gz"

    def convert_records(records: Iterable[ArcRecord | CorruptSpan]) -> Iterator[bytes]:
        warcinfo_id = None
        for record in records:
            counts[type(record)] += 1
            if isinstance(record, CorruptSpan):
                continue
            headers = {
                "WARC-Record-ID": _record_id(path, record.offset),
                "WARC-Date": _warc_date(record.captured),
            }
            if record.fields["url"].startswith(DESCRIPTION_SCHEME):
                warcinfo_id = headers["WARC-Record-ID"]
                warcinfo_headers = {
                    "WARC-Type": "warcinfo",
                    "WARC-Filename": filename,
                    "Content-Type": "text/plain",
                }
                yield warc.serialize_record(warcinfo_headers | headers, record.block)
            else:
                yield _serialize_capture(
                    record,
                    headers | {"WARC-Warcinfo-ID": warcinfo_id},
                    originals.get(record.offset),
                )

    with open_archive(path) as stream:
        output_uri = write_archive(
            folder, filename, convert_records(read_arc(stream)), level
        )
    yield {
        "source": path,
        "path": output_uri,
        "n_records": counts[ArcRecord],
        "n_revisits": len(originals),
        "n_damaged": counts[CorruptSpan],
    }


def _serialize_capture(
    record: ArcRecord, base_headers: dict, original: dict | None
) -> bytes:
    http_head, payload = warc.split_http_response(record.block)
    non_null_fields = {
        name: value
        for name, value in record.fields.items()
        if value not in _NULL_SENTINELS
    }
    headers = {
        "WARC-Type": "response" if http_head else "resource",
        **base_headers,
        "WARC-Target-URI": warc.escape_target_uri(record.fields["url"]),
        "WARC-IP-Address": non_null_fields.get("address"),
        "WARC-Payload-Digest": warc.digest_label(payload),
        "Content-Type": (
            warc.HTTP_RESPONSE
            if http_head
            else non_null_fields.get("content_type", "application/octet-stream")
        ),
        "ARC-Result-Code": non_null_fields.get("result_code"),
        "ARC-Checksum": non_null_fields.get("checksum"),
        "ARC-Location": non_null_fields.get("location"),
    }
    if not original:
        return warc.serialize_record(headers, record.block)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return warc.serialize_record(headers | revisit_headers, http_head)


def _read_file(path: str, payloads: bool) -> Iterator[dict]:
    with open_archive(path) as stream:
        for headers, block in warc.read_warc(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = (
                warc.split_http_response(block) if is_http else (b"", block)
            )
            record_type, block_digest = headers.get("warc-type"), warc.digest_hex(
                headers.get("warc-block-digest")
            )
            declared_digest = headers.get("warc-payload-digest")
            yield {
                "path": path,
                "record_type": record_type,
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": (
                    warc.digest_hex(declared_digest)
                    if record_type == "revisit"
                    else sha1(payload).hexdigest()
                ),
                "refers_to": headers.get("warc-refers-to"),
                "intact": block_digest and block_digest == sha1(block).hexdigest(),
                "payload": payload if payloads else None,
            }
