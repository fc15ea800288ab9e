"""Synthetic document generators and pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "id",
    "node",
    "document",
    "head",
    "host",
    "count",
    "draw",
    "offset",
    "size",
    "weight",
]


def vocabulary(syllables: str, count: int = 2000, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return sorted(
        {
            "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
            for _ in range(count)
        }
    )


WORDS = vocabulary("ka lo mi ne su ta ré 별 vo zi")


def random_text(rng: Random, num_words: int, words: Sequence[str] = WORDS) -> str:
    return " ".join(rng.choices(words, k=num_words))


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def create_df_with_conflicts(spark, schema: str, rows: list):
    """Create a multi-partition DataFrame with an extra column for each name in :data:`CONFLICTING_COLUMNS`."""
    extra_fields = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    return frame(
        spark, schema + extra_fields, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(3)


def check_and_drop_conflicts(df) -> list:
    """Assert that the conflicting columns are unchanged and return the collected rows without them."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [
        tuple(row[name] for name in df.columns if name not in CONFLICTING_COLUMNS)
        for row in rows
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def get_shingles(text: str, size: int = 5) -> set:
    words = words_of(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else {text}
    )


def find_repeated_spans(
    texts: Sequence[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[offset : offset + min_bytes]
        for data in encoded
        for offset in range(len(data) - min_bytes + 1)
    )

    def find_spans(data: bytes) -> list[tuple[int, int]]:
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if ngram_counts[data[offset : offset + min_bytes]] > 1:
                repeat_mask[offset : offset + min_bytes] = b"x" * min_bytes
        return [match.span() for match in re.finditer(b"x+", repeat_mask)]

    return list(map(find_spans, encoded))


def cluster_by_brute_force(
    ids: Sequence[int], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Find connected components and return ``(id, class_id, n_links, kept)`` rows. ``is_linked`` takes two row indices."""
    neighbors = [[] for _ in ids]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            neighbors[i].append(j)
            neighbors[j].append(i)
    cluster_ids = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = ids[root]
                stack += neighbors[node]
    return [
        (row_id, cluster_ids[node], len(neighbors[node]), row_id == cluster_ids[node])
        for node, row_id in enumerate(ids)
    ]
