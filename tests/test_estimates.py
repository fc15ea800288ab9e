"""Compare approximate aggregates and character counts with exact Python results, using synthetic data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, floor
from random import Random

from chatlake.analytics import audience, chat, gifts
from chatlake.functions.times import DAY_MS
from tests.awkward_data import TEXTS
from tests.support import assert_same_rows, frame


def test_character_counts(spark):
    texts = [*TEXTS, *TEXTS[:5], "ǆ ŉ ᾳ ı İ 𐐨", "aA" * 32768]
    occurrences = Counter(character for text in texts for character in text.upper())
    message_counts = Counter(
        character for text in texts for character in set(text.upper())
    )
    result_df = chat.character_counts(
        frame(spark, "chat_text string", [(text,) for text in [*texts, None]])
    )
    assert_same_rows(
        result_df.collect(),
        [
            (ord(char), count, message_counts[char])
            for char, count in occurrences.items()
        ],
    )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    seeded_counts = {
        "ㅋㅋ": 40_000,
        "a\tb": 400,
        "A b": 330,
        "\0🎈": 300,
        "between": 200,
        "rare": 130,
    }
    words = [*Counter(seeded_counts).elements(), *(f"w{n}" for n in range(100_000))]
    Random(0).shuffle(words)
    texts = [
        None,
        "",
        "  ",
        *("  ".join(words[n : n + 50]) for n in range(0, len(words), 50)),
    ]
    estimates = chat.frequent_words(
        frame(spark, "chat_text string", [(text,) for text in texts]).coalesce(2)
    ).collect()

    counts, total = Counter(words), len(words)
    assert {row.word for row in estimates} >= {
        word for word, count in counts.items() if count >= 0.002 * total
    }
    for word, occurrences, total_words in estimates:
        assert counts[word] >= 0.001 * total
        assert abs(occurrences - counts[word]) <= 0.0004 * total
        assert total_words == total


def test_distinct_chatters_per_day_and_week(spark):
    rng = Random(0)
    rows = [
        ("big", f"u{rng.randrange(30_000)}", rng.randrange(10 * DAY_MS))
        for _ in range(60_000)
    ]
    rows += [
        ("", "", -1),
        ("", "", -1),
        ("small", "a", 0),
        ("small", "A", 0),
        ("small", "a", DAY_MS),
    ]
    rows_with_nulls = [(None, "a", 0), ("unseen", None, 0), ("unseen", "a", None)]
    chatters = defaultdict(set)
    for bj_id, user, ms in rows:
        day = date(1970, 1, 1) + timedelta(days=ms // DAY_MS)
        chatters[bj_id, "day", day].add(user)
        chatters[bj_id, "week", day - timedelta(days=day.weekday())].add(user)

    chat_df = frame(
        spark, "bj_id string, user_id string, chat_now bigint", rows + rows_with_nulls
    )
    estimates = audience.estimate_distinct_chatters(
        audience.daily_chatter_sketches(chat_df)
    ).collect()
    assert_same_rows([row[:3] for row in estimates], chatters)
    for row in estimates:
        assert abs(row.chatter_count - len(chatters[row[:3]])) <= 0.03 * len(
            chatters[row[:3]]
        )


def test_gift_quantiles_are_within_rank_error_tolerance(spark):
    rng = Random(0)
    amounts = {
        "big": [rng.randrange(-50, 10**6) for _ in range(30_000)],
        "one": [2**31 - 1],
        "": [-3, 0, 0, 7],
    }
    gift_records = [
        (bj_id, amount) for bj_id, values in amounts.items() for amount in values
    ]
    rows = [(gift_id, *gift) for gift_id, gift in enumerate(gift_records)]
    gift_df = frame(
        spark,
        "gift_id bigint, bj_id string, balloon_num int",
        [*rows, *rows[:1] * 9000, (-1, "one", None)],
    )
    results = gifts.gift_quantiles(gift_df).collect()
    assert_same_rows(
        [row[:2] for row in results],
        [(bj_id, len(values)) for bj_id, values in amounts.items()],
    )
    for bj_id, count, *estimates in results:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = ceil((quantile + 0.005) * count)
            assert estimate in sorted(amounts[bj_id])[min_rank - 1 : max_rank]
