"""Schemas of the library's input tables. Timestamps are in epoch milliseconds."""

BROADCAST_KEY = ("bj_id", "b_start_time")
PARTICIPANT_KEY = (*BROADCAST_KEY, "user_id")
CELL_KEY = ("col_family", "row_key", "qualifier")
CELL_COLUMN_KEY = ("col_family", "qualifier")
NICK_KEY = ("user_id", "user_nick", "b_start_time")

_BROADCAST_COLUMNS = (
    "bj_id string, bj_name string, b_title string, b_start_time bigint, "
    "all_viewer int, pc_viewer int, mobile_viewer int, relay_viewer int, total_viewer int"
)

CHAT_LOG = (
    f"chat_id bigint, {_BROADCAST_COLUMNS}, user_titles string, user_id string, login_index int, user_nick string, "
    "is_mobile boolean, userflag bigint, grade string, chat_text string, chat_now bigint, "
    "log_version string, up_count int"
)
GIFT_LOG = (
    f"gift_id bigint, {_BROADCAST_COLUMNS}, user_id string, login_index int, user_nick string, "
    "balloon_num int, now_time bigint, log_version string, up_count int"
)
LINES = "file_name string, line_no bigint, raw_line string"
CELLS = (
    "row_key string, col_family string, qualifier string, ts_ms bigint, payload binary"
)
NICK_INDEX = (
    "entry_id string, user_id string, user_nick string, b_start_time bigint, "
    "nick_start_ms bigint, nick_end_ms bigint"
)
NICK_REQUESTS = "request_id bigint, user_nick string"

TABLES = {
    "chat_log": CHAT_LOG,
    "gift_log": GIFT_LOG,
    "chat_lines": LINES,
    "gift_lines": LINES,
    "film_lines": LINES,
    "chat_cells": CELLS,
    "gift_cells": CELLS,
    "nick_index": NICK_INDEX,
    "nick_requests": NICK_REQUESTS,
}
