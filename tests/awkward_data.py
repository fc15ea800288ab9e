"""A small data folder that is as awkward as the tables' guarantees allow.

Every name, message and damaged byte here is made up for the tests. One user in one broadcast holds
about a third of each table, and one record of each log comes a hundred times.
"""

from __future__ import annotations

import struct
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from chatlake import schemas
from chatlake.functions.times import DAY_MS, HOUR_MS, MAX_TIME_MS
from chatlake.plans.common import (
    DEFAULT_BROADCASTER,
    HISTORY_END_MS,
    DEFAULT_NICK,
    DEFAULT_SECOND_NICK,
    DEFAULT_SECOND_USER,
    DEFAULT_USER,
)
from tests.support import (
    FAMILY_MS,
    make_arrow_table,
    chat_line,
    chat_payload,
    encode_length_prefixed,
    make_gift_line,
    row_key,
)

BROADCASTERS = [
    DEFAULT_BROADCASTER,
    "LanternMoth9",
    "",
    "a^b",
    "^",
    "달빛",
    "￮",
    "🐤tv",
    "b1",
    "b2",
    "b3",
    "b4",
]
USERS = [
    DEFAULT_USER,
    DEFAULT_SECOND_USER,
    "",
    "MossFinch42",
    f"{DEFAULT_USER} ",
    "a,b",
    "￮",
    "🐤",
    *(f"u{n}" for n in range(25)),
]
NICKS = [
    DEFAULT_NICK,
    DEFAULT_SECOND_NICK,
    "plumkettle",
    f"{DEFAULT_NICK} ",
    "",
    " ",
    "[velu]Zo",
    "VELU_zo",
    "velu별",
    "é🐤",
    "É🐤",
    "a",
    "ab",
]
STARTS = [FAMILY_MS, FAMILY_MS + 1000, FAMILY_MS + 3 * DAY_MS, 0, -5, 2**63 - 1]
TEXTS = [
    "",
    " ",
    "hi",
    "Hi",
    "hi there",
    "ㅋㅋ",
    "straße ﬁn",
    "é é",
    "a\0b",
    "🎈",
    "퐁🎈\0\U0010ffff",
    '"q" \\',
]
TEXTS += ["oh, Wuhu wuhu", "ㅋㅋㅋ_velu velu별"]
BAD_NUMBERS = [
    "",
    " 5",
    "5 ",
    "1.0",
    "1e3",
    "x",
    "+",
    "٣",
    "-1",
    "+007",
    str(2**31),
    str(2**63),
    str(MAX_TIME_MS + 1),
]
DAMAGED_PAYLOADS = [
    b"",
    b"\0\0\0",
    encode_length_prefixed(),
    b"bare text",
    chat_payload("cut short")[:-2],
    chat_payload("one")[:5],
    chat_payload("padded") + b"\0",
    b"\0\0\0\3" + chat_payload("too", "few")[4:],
    b"\0\0\0\1" + chat_payload("too", "many")[4:],
    b"\xff\xff\xff\xff" + chat_payload("negative")[4:],
    b"\x7f\xff\xff\xff" + chat_payload("huge")[4:],
    encode_length_prefixed("🎈".encode()),
    encode_length_prefixed(b"a\0b"),
    encode_length_prefixed(b"\xed\xa0\xbc"),
    encode_length_prefixed(b"fine", b"\xc1\x81"),
]
FILM_FIELD_VALUES = [
    ["1", "007", "-3", str(2**40), '"12"', ""],
    [
        "Big",
        "big-Zo",
        "Bigger",
        " The BIG ",
        '"Big, ""Big"""',
        "별Big",
        "",
        '""',
        '"open',
        'mid"quote',
        '"a"b',
    ],
    ["drama", '"food, travel"', '""""', ""],
    ["2020-02-29", "2021-02-29", "0000-01-01", "1582-10-10", "2020-1-1", ""],
    ["90", "+5", ""],
    ["7", "7.25", "-0.5", ""],
    ["true", "FALSE", ""],
    ["extra"],
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write a data folder. Tables that are not given are empty, and columns that are not given null."""
    for name, columns in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    dice = EdgeCaseGenerator(seed)
    requested = [
        DEFAULT_NICK,
        DEFAULT_NICK,
        None,
        "",
        " PLUMKETTLE",
        "PlumKetle",
        "뭉게별",
        "é🐥",
        "b",
        "abc",
        "n7",
    ]
    tables = {
        "chat_log": dice.log("chat_id", "chat_now", "chat_text", TEXTS, 900),
        "gift_log": dice.log(
            "gift_id",
            "now_time",
            "balloon_num",
            [0, 1, 5, 6, -3, 2**31 - 1, -(2**31)],
            300,
        ),
        "chat_lines": dice.files(dice.chat_lines()),
        "gift_lines": dice.files(dice.gift_lines()),
        "film_lines": dice.files(
            [
                ",".join(map(dice.choice, FILM_FIELD_VALUES[: dice.randint(0, 12)]))
                for _ in range(120)
            ]
        ),
        "chat_cells": dice.cells(500, dice.chat_payload),
        "gift_cells": dice.cells(250, dice.gift_payload),
        "nick_index": dice.index(),
        "nick_requests": [
            {"request_id": number, "user_nick": nick}
            for number, nick in enumerate(requested)
        ],
    }
    return write_tables(
        folder, {name: dice.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def write_int64_boundary_tables(folder: Path) -> Path:
    """One user whose ids and times lie at the very ends of the 64-bit range."""
    times = [-(2**63), -(2**63) + 1, 0, 2**63 - 2, 2**63 - 1]
    who = {
        "bj_id": DEFAULT_BROADCASTER,
        "b_start_time": FAMILY_MS,
        "user_id": DEFAULT_USER,
        "user_nick": DEFAULT_SECOND_NICK,
    }
    column = {
        "col_family": str(FAMILY_MS),
        "qualifier": DEFAULT_USER,
        "payload": chat_payload("hi"),
    }
    cells = [{**column, "row_key": str(ms), "ts_ms": ms} for ms in times]
    gifts = [{**who, "gift_id": ~ms, "now_time": ms, "balloon_num": 1} for ms in times]
    chat = [
        {**who, "chat_id": ~ms, "chat_now": ms, "chat_text": "hi"}
        for ms in (times[0], times[-1])
    ]
    index = [
        {
            **who,
            "entry_id": f"{start}:{end}",
            "nick_start_ms": start,
            "nick_end_ms": end,
        }
        for start, end in product(times, repeat=2)
    ]
    tables = {
        "chat_log": chat,
        "gift_log": gifts,
        "chat_cells": cells,
        "gift_cells": cells,
        "nick_index": index,
    }
    return write_tables(folder, {**tables, "nick_requests": [(0, DEFAULT_SECOND_NICK)]})


class EdgeCaseGenerator(Random):
    def act(self) -> dict:
        """Who did something, where and when. Times cluster, so that they tie and fall on the edges of windows."""
        near = (
            FAMILY_MS
            + self.choice([0, 1_800_000, 3_600_001, 6_737_000])
            + self.randrange(30) * 1000
        )
        act = {
            "bj": DEFAULT_BROADCASTER,
            "start": FAMILY_MS,
            "user": DEFAULT_USER,
            "now": near + self.choice([0, 0, 1, 999]),
        }
        if self.random() > 1 / 3:
            act["user"] = self.choice(USERS)
            if self.random() > 0.3:
                act.update(bj=self.choice(BROADCASTERS), start=self.choice(STARTS))
                act["now"] += self.choice([0, 0, 3, -9, -15, -23]) * DAY_MS
        place = USERS.index(act["user"])
        return {
            **act,
            "nick": (
                self.choice(NICKS)
                if place < 8
                else f"n{place - self.randrange(2 if place % 6 else 1)}"
            ),
        }

    def with_nulls(self, row: dict) -> dict:
        return {
            column: None if self.random() < 0.04 else value
            for column, value in row.items()
        }

    def log(
        self,
        id_column: str,
        time_column: str,
        value_column: str,
        values: list,
        count: int,
    ) -> list[dict]:
        rows = []
        for number in range(count):
            act = self.act()
            odd_times = [-1, -20_001, 0, act["now"] // 1000, HISTORY_END_MS]
            row = {
                "bj_id": act["bj"],
                "b_start_time": act["start"],
                "b_title": self.choice(TEXTS),
                "all_viewer": self.randrange(100),
                "user_id": act["user"],
                "user_nick": act["nick"],
                time_column: (
                    self.choice(odd_times) if self.random() < 0.06 else act["now"]
                ),
                value_column: self.choice(values),
            }
            copies = self.choice([1, 1, 1, 2, 3]) if number else 100
            rows += [
                {
                    id_column: 3 * number - 50,
                    **(self.with_nulls(row) if number else row),
                }
            ] * copies
        return rows

    def spoil(self, line: str) -> str:
        fields = line.split("\t")
        if self.random() < 0.15:
            fields[self.choice([3, -3, -4])] = self.choice(BAD_NUMBERS)
        if self.random() < 0.15:
            fields = fields[: self.choice([0, 4, -3, -2])] + [""] * self.randrange(3)
        return "\t".join(fields)

    def chat_lines(self) -> list[str]:
        lines = [
            self.spoil(chat_line(self.choice(TEXTS), **self.act())) for _ in range(500)
        ]
        at_the_limit = [
            "x" * 65535,
            "x" * 65536,
            "\0" * 32768,
            "🎈" * 10922 + "abc",
            "🎈" * 10923,
        ]
        two_starts = [
            chat_line("early", start=99),
            chat_line("late", start=100),
            chat_line("too", start="+0100"),
        ]
        return [
            *lines,
            *map(chat_line, at_the_limit),
            *two_starts,
            chat_line(now=0),
            chat_line(now=MAX_TIME_MS),
        ]

    def gift_lines(self) -> list[str]:
        return [
            self.spoil(make_gift_line(self.choice([1, 0, -7, 2**31 - 1]), **self.act()))
            for _ in range(300)
        ]

    def files(self, lines: list[str]) -> list[dict]:
        names = ["b.log", "B.log", "a 1.log", "🐤.log", "￮.log"]
        return [
            {"file_name": names[place % 5], "line_no": place // 5 + 1, "raw_line": line}
            for place, line in enumerate(lines)
        ]

    def chat_payload(self) -> bytes:
        if self.random() < 0.2:
            return self.choice(DAMAGED_PAYLOADS)
        return chat_payload(
            *self.choices(TEXTS, k=self.choice([1] * 20 + [2, 2, 3, 5, 257]))
        )

    def gift_payload(self) -> bytes:
        return (struct.pack(">i", self.choice([1, -7])) + b"x")[
            : self.choice([4, 4, 5, 3, 0])
        ]

    def cells(self, count: int, payload) -> list[dict]:
        odd_keys = [
            "",
            "nokey",
            "7^one",
            "^^",
            "x^b^20230531-110743.000",
            "0^b^1685531263000",
        ]
        odd_keys += ["1234567890^b^20230531-110743.000"]
        odd_keys += [
            f"0^b^{time}"
            for time in (
                "20230229-000000.000",
                "20230531-240000.000",
                "19691231-235959.999",
            )
        ]
        cells = {}
        for _ in range(count):
            act = self.act()
            odd = self.random() < 0.08
            key = (
                self.choice(odd_keys)
                if odd
                else row_key(act["bj"], act["now"], self.choice([0] * 9 + [12]))
            )
            family = (
                self.choice(["legacy_cf", f"0{FAMILY_MS}", ""])
                if self.random() < 0.08
                else str(act["start"])
            )
            address = {"row_key": key, "col_family": family, "qualifier": act["user"]}
            time = act["now"] + self.choice([0, 0, 0, -1, 1])
            cells[tuple(address.values())] = {
                **address,
                "ts_ms": time,
                "payload": payload(),
            }
        return list(cells.values())

    def index(self) -> list[dict]:
        entries = []
        for number in range(300):
            act = self.act()
            start = act["now"] // 1000 if self.random() < 0.01 else act["now"]
            end = act["now"] + self.choice(
                [0, 0, 1, 999, 4000, 9000, -1, -3001] * 4 + [HOUR_MS]
            )
            window = self.with_nulls(
                {"user_nick": act["nick"], "nick_start_ms": start, "nick_end_ms": end}
            )
            entry = {"user_id": act["user"], "b_start_time": act["start"], **window}
            entries += [
                {"entry_id": f"e{number}-{copy}", **entry}
                for copy in range(self.choice([1, 1, 2]))
            ]
        return [
            *entries,
            {
                "entry_id": "bridge",
                "user_id": DEFAULT_USER,
                "user_nick": "n7",
                "b_start_time": 0,
            },
        ]
