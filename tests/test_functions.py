"""Compare column expressions with Python reference implementations, using random text and corrupted bytes."""

from __future__ import annotations

import csv
import struct
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, split, transform

from chatlake.functions import keys, modified_utf8, parsing, payloads, text, times
from chatlake.functions.columns import content_id
from tests.awkward_data import DAMAGED_PAYLOADS
from tests.support import chat_payload, frame, java_bytes, java_text, row_key

# The first and last character of each encoded length, plus those adjacent to the surrogate range.
BOUNDARY_CHARS = "\0\x01\x7f\x80߿ࠀ퟿￿\U00010000\U0010ffff"
SMALLEST, LARGEST = -(2**63), 2**63 - 1


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type: str, values: list) -> list:
        df = frame(spark, f"value {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return apply


def random_texts(count: int) -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(BOUNDARY_CHARS + "ab ^\né퐁🎈", k=rng.randrange(8)))
        for _ in range(count)
    ]


def test_modified_utf8_matches_java_and_round_trips(evaluate):
    texts = random_texts(500)
    encoded = list(map(java_bytes, texts))
    assert evaluate(modified_utf8.encode, "string", texts) == encoded
    assert evaluate(modified_utf8.encoded_length, "string", texts) == list(
        map(len, encoded)
    )
    assert evaluate(modified_utf8.decode, "binary", encoded) == texts


def test_decodes_only_valid_modified_utf8(evaluate):
    rng, corrupted = Random(1), []
    for data in map(java_bytes, random_texts(2000)):
        offset = rng.randint(0, len(data))
        inserted = bytes(
            rng.choices(b"\x00\x80\xa0\xb0\xc0\xc1\xe0\xed\xf0\xff", k=rng.randrange(3))
        )
        corrupted.append(data[:offset] + inserted + data[offset + rng.randrange(4) :])
    assert evaluate(modified_utf8.decode, "binary", corrupted) == list(
        map(java_text, corrupted)
    )


def test_message_packing_round_trips(evaluate):
    cells = [random_texts(count) for count in (1, 2, 255, 256, 257, 513)] + [
        [""],
        ["x" * 65535, "y" * 40000],
    ]
    packed = evaluate(
        lambda joined: payloads.pack_messages(split(joined, ";")),
        "string",
        list(map(";".join, cells)),
    )
    assert packed == [chat_payload(*messages) for messages in cells]
    assert evaluate(payloads.unpack_messages, "binary", packed) == cells
    assert evaluate(payloads.first_message, "binary", packed) == [
        messages[0] for messages in cells
    ]


def test_corrupt_payload_unpacks_to_null_but_first_message_may_be_readable(evaluate):
    assert evaluate(payloads.unpack_messages, "binary", DAMAGED_PAYLOADS) == [
        None
    ] * len(DAMAGED_PAYLOADS)
    readable = list(
        filter(None, evaluate(payloads.first_message, "binary", DAMAGED_PAYLOADS))
    )
    assert readable == ["padded", "too", "too", "negative", "huge", "fine"]


def test_oversized_message_is_rejected_not_truncated(evaluate):
    texts = [
        "x" * 65535,
        "x" * 65536,
        "\0" * 32767,
        "\0" * 32768,
        "🎈" * 10922,
        "🎈" * 10923,
    ]
    assert evaluate(payloads.fits_cell, "string", texts) == [True, False] * 3
    with pytest.raises(Exception, match="more than 65535 bytes"):
        evaluate(
            lambda message: payloads.pack_messages(array(message)), "string", texts
        )


def test_amounts_are_signed_big_endian(evaluate):
    amounts = [0, 1, -1, 256, 2**31 - 1, -(2**31)]
    packed = [struct.pack(">i", amount) for amount in amounts]
    assert evaluate(payloads.pack_int, "int", amounts) == packed
    assert evaluate(
        payloads.unpack_int, "binary", [*packed, b"\0\0\0\7more", b"\0\0\7"]
    ) == [*amounts, 7, None]


def test_string_hash_matches_java_hash_code(evaluate):
    def java_hash_code(value: str) -> int:
        code_units = [
            unit for (unit,) in struct.iter_unpack(">H", value.encode("utf-16-be"))
        ]
        return (
            sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
            % 2**32
        )

    texts = ["hello", "z" * 100, *random_texts(200)]
    assert java_hash_code("hello") == 99162322
    assert evaluate(keys.string_hash, "string", texts) == list(
        map(java_hash_code, texts)
    )


def test_row_keys_use_utc_and_round_trip(strained):
    rng = Random(2)
    timestamps = [
        0,
        999,
        951782400000,
        times.MAX_TIME_MS,
        *(rng.randrange(times.MAX_TIME_MS) for _ in range(196)),
    ]
    records = list(zip(random_texts(200), timestamps, strict=True))
    keys_df = frame(strained, "bj string, ms bigint", records).select(
        keys.build_row_key("bj", "ms", "ms").alias("key")
    )
    parsed_df = keys_df.select(
        "key", keys.key_bucket("key"), keys.key_broadcaster("key"), keys.key_time("key")
    )
    assert parsed_df.collect() == [(row_key(bj, ms), 0, bj, ms) for bj, ms in records]


def test_key_time_is_null_for_invalid_timestamps(evaluate):
    invalid_times = [
        "20230229-000000.000",
        "20231301-000000.000",
        "20230100-000000.000",
        "20230531-240000.000",
    ]
    invalid_times += [
        "20230531-006000.000",
        "20161231-235960.000",
        "19691231-235959.999",
        "20230531-000000.000\n",
    ]
    assert evaluate(
        keys.key_time, "string", [f"0^bj^{time}" for time in invalid_times]
    ) == [None] * len(invalid_times)


def test_resalted_keys_match_newly_built_keys(evaluate):
    def build_key(bj_id, num_buckets):
        return keys.build_row_key(bj_id, lit(77), lit(5), num_buckets)

    expected = evaluate(lambda bj_id: build_key(bj_id, 16), "string", random_texts(300))
    resalted = evaluate(
        lambda bj_id: keys.resalt_key(build_key(bj_id, 3), lit("77"), 16),
        "string",
        random_texts(300),
    )
    assert resalted == expected
    assert {key.partition("^")[0] for key in expected} == set(map(str, range(16)))


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["", " 5", "5\n", "1.0", "2147483648", "٣", "-"],
        ),
        (
            "bigint",
            {"0" * 30 + "1": 1, str(SMALLEST): SMALLEST},
            [str(2**63), "1e3", "5L"],
        ),
        ("double", {"7": 7.0, "-0.25": -0.25}, ["7.", ".5", "1e3", "NaN", "7d"]),
        ("boolean", {"TRUE": True, "fAlse": False}, ["t", "yes", "1", "falſe"]),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-1-1", "2020", "2020-01-01T00"],
        ),
    ],
)
def test_parse_as_requires_exact_type_format(evaluate, kind, accepted, refused):
    parsed = evaluate(
        lambda value: parsing.parse_as(value, kind), "string", [*accepted, *refused]
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_csv_parsing_matches_standard_library(evaluate):
    valid = ["a,,b,", '"a,b","say ""hi""", c ', '"","""",x', '"' + '""ab' * 20000 + '"']
    malformed = ['"open', 'mid"quote', '"a"b', ' "padded"']
    assert (
        evaluate(parsing.has_sound_quoting, "string", valid + malformed)
        == [True] * 4 + [False] * 4
    )
    fields = evaluate(
        lambda line: transform(parsing.split_csv(line), parsing.csv_value),
        "string",
        valid,
    )
    assert fields == [
        [field or None for field in record] for record in csv.reader(valid)
    ]


def test_has_word_matches_whole_alphanumeric_tokens(evaluate):
    cases = {
        "[velu]Zo": True,
        "VELU_zo": True,
        "veluZo": False,
        "velu별": False,
        "velu7": False,
        None: None,
    }
    assert evaluate(
        lambda name: text.has_word(name, "Velu"), "string", list(cases)
    ) == list(cases.values())


def test_tab_tokens_drops_only_trailing_empty_tokens(evaluate):
    assert evaluate(text.tab_tokens, "string", ["", "\t\t", "\ta\t\tb\t\t"]) == [
        [""],
        [],
        ["", "a", "", "b"],
    ]


def test_time_functions_round_down_without_overflow(evaluate):
    timestamps = [SMALLEST, -1001, -1000, -1, 0, 999, LARGEST]
    assert evaluate(times.second_of, "bigint", timestamps) == [
        ms // 1000 for ms in timestamps
    ]
    period_starts = evaluate(
        lambda ms: times.period_start_ms(times.second_of(ms), 1000),
        "bigint",
        timestamps,
    )
    assert period_starts == [max(ms // 1000 * 1000, SMALLEST) for ms in timestamps]
    durations = evaluate(
        lambda ms: times.elapsed(ms, lit(5)), "bigint", [*timestamps, None]
    )
    assert durations == [*(min(5 - ms, LARGEST) for ms in timestamps), None]
    assert evaluate(times.utc_date, "bigint", [-1, LARGEST]) == [
        date(1969, 12, 31),
        None,
    ]


def test_weeks_start_on_monday(evaluate):
    monday_ms = 4 * times.DAY_MS
    mondays = evaluate(
        lambda ms: times.week_start_date(times.week_index(ms)),
        "bigint",
        [-1, monday_ms - 1, monday_ms],
    )
    assert mondays == [date(1969, 12, 29), date(1969, 12, 29), date(1970, 1, 5)]


def test_content_ids_distinguish_column_boundaries(spark):
    df = frame(
        spark,
        "a string, b string",
        [("x:", "y"), ("x", ":y"), ("", "x:y"), ("x:y", "")],
    )
    assert len(set(df.select(content_id("a", "b")).collect())) == 4
