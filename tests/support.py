"""Pure-Python reference codecs, test table builders and result comparison helpers. All log lines are synthetic."""

from __future__ import annotations

import struct
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa

from chatlake import schemas

FAMILY_MS = 1685531263000

_ARROW_TYPES = {"bigint": "int64", "int": "int32", "boolean": "bool"}


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in schemas.TABLES:
        path = data_dir / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def comparable(value):
    if isinstance(value, dict):
        return tuple((key, comparable(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 10) if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_counts = Counter(map(comparable, actual))
    expected_counts = Counter(map(comparable, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra: {extra[:3]!s:.1500}\n{len(missing)} missing: {missing[:3]!s:.1500}"
        )


def java_bytes(text: str) -> bytes:
    """Encode the UTF-16 code units of ``text`` as Java modified UTF-8."""
    code_units = (
        chr(unit) for (unit,) in struct.iter_unpack(">H", text.encode("utf-16-be"))
    )
    return b"".join(
        b"\xc0\x80" if unit == "\0" else unit.encode("utf-8", "surrogatepass")
        for unit in code_units
    )


def java_text(data: bytes) -> str | None:
    """Decode Java modified UTF-8, or return None if ``data`` does not round-trip through :func:`java_bytes`."""
    try:
        code_units = data.replace(b"\xc0\x80", b"\0").decode("utf-8", "surrogatepass")
        text = code_units.encode("utf-16-be", "surrogatepass").decode("utf-16-be")
    except UnicodeError:
        return None
    return text if java_bytes(text) == data else None


def encode_length_prefixed(*messages: bytes) -> bytes:
    return struct.pack(">i", len(messages)) + b"".join(
        struct.pack(">H", len(data)) + data for data in messages
    )


def chat_payload(*texts: str) -> bytes:
    return encode_length_prefixed(*map(java_bytes, texts))


def row_key(bj_id: str, timestamp_ms: int, bucket: int = 0) -> str:
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=timestamp_ms)
    return f"{bucket}^{bj_id}^{timestamp:%Y%m%d-%H%M%S}.{timestamp_ms % 1000:03d}"


def chat_line(
    text="hi", now=FAMILY_MS, user="ann", nick="Ann", bj="bj", start=FAMILY_MS
) -> str:
    broadcast_fields = [bj, "name", "title", start, 9, 4, 5, 0, 20]
    return "\t".join(
        map(
            str,
            [
                *broadcast_fields,
                "",
                user,
                1,
                nick,
                "true",
                0,
                "viewer",
                text,
                now,
                "2.4",
                3,
            ],
        )
    )


def make_gift_line(
    amount=1, now=FAMILY_MS, user="ann", nick="Ann", bj="bj", start=FAMILY_MS
) -> str:
    return "\t".join(
        map(
            str,
            [
                bj,
                "name",
                "title",
                start,
                9,
                4,
                5,
                0,
                20,
                user,
                1,
                nick,
                amount,
                now,
                "2.4",
                3,
            ],
        )
    )


def make_arrow_table(schema_ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES.get(dtype, dtype))
        for name, dtype in map(str.split, schema_ddl.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, schema_ddl: str, rows: list):
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows))


def make_lines_df(spark, **files: list[str]):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return frame(spark, schemas.LINES, rows)


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return metrics for the stages it triggers, including those of its streaming queries."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return list(map(sc.statusStore().lastStageAttempt, stage_ids))


def get_physical_plan(df) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
