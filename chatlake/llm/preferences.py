"""Format chosen/rejected conversation pairs for preference training.

Turns are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. The two special tokens get the ids after the base
vocabulary and its end-of-text id. Inside a turn they are encoded as ordinary text, which prevents turn injection.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from chatlake.llm.arrays import list_array, lengths_to_offsets
from chatlake.llm.tables import join_aggregate, text_digest

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PARTS = ("prompt", "chosen", "rejected")

_TRAINED_ROLE = "assistant"
_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex, applied before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PAIRS_PER_BATCH = 256
_ENCODE_CHUNK_CHARS = 400_000
_RENDERED_SCHEMA = (
    "prompt string, prompt_ids array<int>, chosen string, chosen_ids array<int>, chosen_mask array<tinyint>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<tinyint>"
)


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file (by default in ``TOKENIZER_DIR``) and add the two special tokens."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_path.read_bytes().splitlines())
    }
    eot_id = max(ranks.values()) + 1
    special_tokens = {TURN_START: eot_id + 1, TURN_END: eot_id + 2}
    return tiktoken.Encoding(
        vocab_path.stem,
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def split_at_divergence(
    chosen: DataFrame, rejected: DataFrame, turns_per_row: int
) -> DataFrame:
    """Split each ``conv_id`` and ``page`` into :data:`PARTS`, as sorted arrays of distinct ``(turn, role, text)``.

    Turns are matched by number. ``fork_turn`` is the first turn that differs in role or text or exists on only
    one side, and is null if the sides are identical. Earlier turns form the ``prompt``. Texts are shuffled only
    once: divergence is computed per page, and multi-page conversations find their earliest one using text digests.
    """
    if turns_per_row < 1:
        raise ValueError("a row holds at least one turn")
    turns = _normalize_turns(chosen, "chosen").unionByName(
        _normalize_turns(rejected, "rejected")
    )
    turns = turns.withColumn("page", expr(f"turn div {int(turns_per_row)}"))

    multi_page_convs = (
        turns.groupBy("conv_id")
        .agg((F.min("page") < F.max("page")).alias("paged"))
        .filter("paged")
    )
    digests = join_aggregate(turns, multi_page_convs, ["conv_id"], "semi").withColumn(
        "text", F.hex(text_digest("text"))
    )
    first_forks = (
        _paginate_turns(digests)
        .groupBy("conv_id")
        .agg(F.min("fork_turn").alias("first_fork"))
    )
    fork_turn = coalesce("first_fork", "fork_turn")
    return join_aggregate(
        _paginate_turns(turns), first_forks, ["conv_id"], "left"
    ).select(
        "conv_id",
        "page",
        fork_turn.alias("fork_turn"),
        F.filter(
            "chosen", lambda turn: fork_turn.isNull() | (turn["turn"] < fork_turn)
        ).alias("prompt"),
        *(
            F.filter(side, lambda turn: turn["turn"] >= fork_turn).alias(side)
            for side in ("chosen", "rejected")
        ),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: tiktoken.Encoding,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair's common prefix once as ``prompt``, and the rest of each side as its completion.

    Each row holds the text and token ids of ``prompt``, ``chosen`` and ``rejected``. The completion loss masks
    are 1 on the text and end token of assistant turns, and 0 elsewhere. Conversations are split into one row per
    ``page`` of ``turns_per_row`` turn numbers to avoid collecting long ones whole; concatenate pages in order.

    Identical sides produce only a prompt, and a missing side has an empty completion. Turns with a null
    ``conv_id`` or ``turn`` are dropped. A null role becomes ``unknown``, null text becomes empty, and text is never
    truncated. Turns are deduplicated, and distinct turns with the same number are ordered by role and text.
    Other columns are ignored. Empty input returns no rows.
    """
    pages = split_at_divergence(chosen, rejected, turns_per_row).withColumn(
        "n_prompt_turns", size("prompt").cast("bigint")
    )
    render = partial(
        _render_pages, tokenizer=chosen.sparkSession.sparkContext.broadcast(tokenizer)
    )
    return pages.mapInArrow(
        render, f"{pages.drop(*PARTS).schema.toNullable().toDDL()}, {_RENDERED_SCHEMA}"
    )


def _normalize_turns(turns: DataFrame, side: str) -> DataFrame:
    return turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(side).alias("side"),
    ).dropna(subset=["conv_id", "turn"])


def _paginate_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's turns per page and add ``fork_turn``, the first turn after their common prefix."""

    def collect_sorted_turns(side: str) -> Column:
        return sort_array(
            collect_set(when(col("side") == side, struct("turn", "role", "text")))
        ).alias(side)

    def get_mismatched_turn(left: Column, right: Column) -> Column:
        return when(~left.eqNullSafe(right), least(left["turn"], right["turn"]))

    pages = turns.groupBy("conv_id", "page").agg(
        collect_sorted_turns("chosen"), collect_sorted_turns("rejected")
    )
    return pages.withColumn(
        "fork_turn", array_min(zip_with("chosen", "rejected", get_mismatched_turn))
    )


def _render_pages(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for offset in range(0, len(input_batch), _PAIRS_PER_BATCH):
            batch = input_batch.slice(offset, _PAIRS_PER_BATCH)
            columns = {
                name: batch[name] for name in batch.column_names if name not in PARTS
            }
            for part in PARTS:
                columns |= _render_part_columns(part, batch[part], tokenizer.value)
            yield pa.record_batch(columns)


def _render_part_columns(
    part: str, pages: pa.ListArray, tokenizer: tiktoken.Encoding
) -> dict[str, pa.Array]:
    """Build the text, token id and (for completions) loss mask columns of one part for a batch of pages."""
    turns = pages.flatten()
    turn_counts = pc.list_value_length(pages).to_numpy()
    roles = turns.field("role")
    texts = turns.field("text")
    rendered = pc.binary_join_element_wise(
        TURN_START, roles, "\n", texts, f"{TURN_END}\n", ""
    )
    ids, mask, offsets = _tokenize(roles.to_pylist(), texts.to_pylist(), tokenizer)
    token_counts = np.diff(offsets[lengths_to_offsets(turn_counts)])
    columns = {
        part: pc.binary_join(list_array(rendered, turn_counts), ""),
        f"{part}_ids": list_array(ids, token_counts),
    }
    return (
        columns
        if part == "prompt"
        else columns | {f"{part}_mask": list_array(mask, token_counts)}
    )


def _tokenize(
    roles: list[str], texts: list[str], tokenizer: tiktoken.Encoding
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids and loss mask of the turns, and each turn's offset into them."""
    start_id, end_id = map(tokenizer.encode_single_token, (TURN_START, TURN_END))
    header_ids = {
        role: [start_id, *_encode_in_chunks(f"{role}\n", tokenizer)]
        for role in set(roles)
    }
    newline_ids = tokenizer.encode_ordinary("\n")
    ids, mask, offsets = array("i"), bytearray(), [0]
    for role, text in zip(roles, texts):
        body_ids = [*_encode_in_chunks(text, tokenizer), end_id]
        ids.fromlist(header_ids[role] + body_ids + newline_ids)
        mask += (
            bytes(len(header_ids[role]))
            + bytes([role == _TRAINED_ROLE]) * len(body_ids)
            + bytes(len(newline_ids))
        )
        offsets.append(len(ids))
    return np.frombuffer(ids, np.int32), np.frombuffer(mask, np.int8), np.array(offsets)


def _encode_in_chunks(text: str, tokenizer: tiktoken.Encoding) -> Iterator[int]:
    """Encode text in chunks, because a million consecutive whitespace characters overflow the tokenizer's stack."""
    chunks = (
        text[start : start + _ENCODE_CHUNK_CHARS]
        for start in range(0, len(text), _ENCODE_CHUNK_CHARS)
    )
    return chain.from_iterable(map(tokenizer.encode_ordinary, chunks))
