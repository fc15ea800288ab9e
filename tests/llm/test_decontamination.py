"""Tests comparing phrase search and decontamination with a brute-force scan of synthetic texts."""

from __future__ import annotations

import re
from random import Random

from chatlake.llm.decontamination import mark_contamination
from chatlake.llm.inverted_index import build_index, find_phrases
from chatlake.llm.tables import store
from tests.llm.corpus import (
    DOCS_SCHEMA,
    random_text,
    create_df_with_conflicts,
    check_and_drop_conflicts,
    words_of,
)
from tests.support import assert_same_rows, frame, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def find_phrase_matches(
    words: list[str], phrase: list[str], slop: int = 0
) -> list[tuple[int, int]]:
    matches = []
    for start in (
        position for position, word in enumerate(words) if [word] == phrase[:1]
    ):
        remaining = list(phrase)
        for stop, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                matches.append((start, stop))
                break
    return matches


def test_contamination_hits_match_brute_force(session):
    rng = Random(3)
    long_item_words = random_text(rng, 25).split()
    ten_word_item = random_text(rng, 10)
    items = [
        (10, " ".join(long_item_words)),
        (9, ten_word_item),
        (9, "Short Item"),
        (2, ten_word_item),
        (None, "nameless one"),
        (4, "la " * 12),
    ]
    items += [(5, None), (6, "?!"), (7, "never seen"), (8, "École")]
    texts = [
        *(
            f"{random_text(rng, 20)} {' '.join(excerpt)} {random_text(rng, 9)}"
            for excerpt in (
                long_item_words,
                long_item_words[3:13],
                long_item_words[3:12],
            )
        ),
        *(f"{ten_word_item} {random_text(rng, 5)}" for _ in range(40)),
        *(
            ", ".join(long_item_words[:11] + ["x"] + long_item_words[11:]),
            f"{random_text(rng, 40_000)} {ten_word_item}",
            "la " * 30,
            "la " * 9,
        ),
        *(
            "a SHORT\nitem; short item",
            "nameless one",
            "never ever",
            "école",
            "ÉCOLE",
            "",
            None,
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, ten_word_item),
        (None, "clean"),
        (0, ten_word_item),
        (0, ten_word_item),
    ]

    def compute_expected(text: str | None) -> tuple:
        words, hits = words_of(text), set()
        for item_id, item_words in (
            (item_id, words_of(text)) for item_id, text in items
        ):
            for start in range(max(len(item_words) - 9, 1)):
                hits |= {
                    (item_id, match)
                    for match in find_phrase_matches(
                        words, item_words[start : start + 10]
                    )
                }
        matched_positions = {
            position for _, match in hits for position in range(*match)
        }
        return (
            sorted({match for _, match in hits}),
            len(matched_positions),
            sorted({str(item_id) for item_id, _ in hits if item_id}),
        )

    result_df = mark_contamination(
        create_df_with_conflicts(session, DOCS_SCHEMA, rows),
        create_df_with_conflicts(session, ITEMS_SCHEMA, items),
    )
    assert_same_rows(
        check_and_drop_conflicts(result_df),
        [(*row, *compute_expected(row[1])) for row in rows],
    )


def test_index_supports_proximity_search_with_varying_posting_list_counts(spark):
    rng = Random(4)
    texts = [random_text(rng, 60, "abcdef") for _ in range(20)]
    phrases = [list("abc"), list("aab"), list("fedc"), ["a"]]
    docs = frame(spark, DOCS_SCHEMA, list(enumerate(texts)))
    index_df = store(build_index(docs))
    phrases_df = spark.createDataFrame(
        [(phrase,) for phrase in [*phrases, ["a"], [], None]], "phrase array<string>"
    )
    for slop, num_posting_lists in [(1, 1), (3, 3)]:
        expected = [
            (doc_id, phrase, *match)
            for doc_id, text in enumerate(texts)
            for phrase in phrases
            for match in find_phrase_matches(text.split(), phrase, slop)
        ]
        assert_same_rows(
            find_phrases(index_df, docs, phrases_df, slop, num_posting_lists)
            .drop("document")
            .collect(),
            expected,
        )


def test_build_index_uses_no_python_udf_or_shuffle(spark):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(build_index(frame(spark, DOCS_SCHEMA, [(1, "a b")]))),
    )


def test_build_index_covers_every_word_without_buffering_postings(spark):
    rows = [
        (1, "a b a"),
        (1, "a b a"),
        (1, "c"),
        (None, "B"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    index_df = build_index(frame(spark, DOCS_SCHEMA, rows))
    assert not re.search("Sort|Aggregate|Window", get_physical_plan(index_df))

    postings = [
        (*row, word, position)
        for row in rows
        for position, word in enumerate(words_of(row[1]))
    ]
    postings_df = frame(spark, f"{DOCS_SCHEMA}, word string, position int", postings)
    expected_df = postings_df.selectExpr(
        "xxhash64(word)", "xxhash64(doc_id, text)", "position"
    )
    assert_same_rows(index_df.collect(), expected_df.collect())


def test_empty_tables(spark):
    docs = frame(spark, f"{DOCS_SCHEMA}, n_hit string", [(1, "a b", "replaced")])
    assert mark_contamination(docs, frame(spark, ITEMS_SCHEMA, [])).collect() == [
        (1, "a b", 0, [], [])
    ]
    assert (
        mark_contamination(
            docs.limit(0), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
