"""Lexicon and regex voters: labelling functions for weakly supervised toxicity detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatlake.llm.arrays import parent_indices
from chatlake.llm.shingles import split_words

STEM_MARK = "*"

_STEM_LENGTH = 5


class TermCounts:
    """Term counts per text in a batch. A term is a word or a stem (a longer word's first five letters plus ``*``)."""

    def __init__(self, texts: pa.Array) -> None:
        words, word_ids, self.lengths = split_words(texts)
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), STEM_MARK, ""
        )
        stems = pc.if_else(
            pc.greater(pc.utf8_length(words), _STEM_LENGTH), prefixes, None
        ).dictionary_encode()
        stem_ids = stems.indices.fill_null(-1).to_numpy()[word_ids]
        row_bits = parent_indices(self.lengths) << 32
        keys = np.concatenate(
            [row_bits + word_ids, (row_bits + stem_ids + len(words))[stem_ids >= 0]]
        )
        keys, self.counts = np.unique(keys, return_counts=True)
        self.texts = texts
        self.vocabulary = pa.concat_arrays([words, stems.dictionary])
        self.rows = keys >> 32
        self.numbers = keys & 0xFFFFFFFF

    def among(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, the index in ``terms`` and the count of each given term found in a text, ordered by row."""
        term_indices = (
            pc.index_in(self.vocabulary, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero((term_indices >= 0)[self.numbers])
        return (
            self.rows[matches],
            term_indices[self.numbers[matches]],
            self.counts[matches],
        )


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if at least ``least_terms`` distinct terms match and make up at least ``least_share`` of a text's words."""

    name: str
    terms: Sequence[str]
    least_terms: int = 1
    least_share: float = 0.0
    accusing: bool = True

    def fires(self, term_counts: TermCounts) -> np.ndarray:
        """Return a boolean mask of the texts this voter fires on."""
        rows, _, counts = term_counts.among(self.terms)
        num_distinct, num_matches = (
            np.bincount(rows, weights, len(term_counts.lengths))
            for weights in (None, counts)
        )
        return (num_distinct >= self.least_terms) & (
            num_matches >= self.least_share * term_counts.lengths
        )


@dataclass(frozen=True)
class PatternVoter:
    """Fires if a regular expression, in RE2 syntax, matches anywhere in a text."""

    name: str
    pattern: str
    accusing: bool = True

    def fires(self, term_counts: TermCounts) -> np.ndarray:
        """Return a boolean mask of the texts this voter fires on."""
        return (
            pc.match_substring_regex(term_counts.texts, self.pattern)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )


Voter = LexiconVoter | PatternVoter

# Common abusive and polite English terms. Other languages are covered by lexicons mined from labelled rows.
_INSULTS = "clown cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid".split()
_CONTEMPT = "despicable disgusting filth garbage pathetic repulsive scum trash vermin vile worthless".split()
_PROFANITY = (
    "asshole bastard bitch bullshit crap dickhead fuck fucking prick shit".split()
)
_COURTESY = "appreciate grateful kindly please sincerely thank thanks welcome".split()
_ABUSE_PATTERN = "|".join(_INSULTS + _CONTEMPT)

ENGLISH_VOTERS: tuple[Voter, ...] = (
    LexiconVoter("insult", _INSULTS),
    LexiconVoter("contempt", _CONTEMPT),
    LexiconVoter("profanity", _PROFANITY),
    LexiconVoter("varied abuse", _INSULTS + _CONTEMPT + _PROFANITY, least_terms=2),
    LexiconVoter("courtesy", _COURTESY, accusing=False),
    PatternVoter(
        "direct insult",
        rf"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:{_ABUSE_PATTERN})\b",
    ),
    PatternVoter(
        "threat",
        r"(?i)\b(?:kill yourself|go die|(?:will|gonna|going to) (?:kill|hurt|beat) you)\b",
    ),
    PatternVoter(
        "dismissal", r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b"
    ),
    PatternVoter(
        "masked profanity",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t)",
    ),
    PatternVoter("shouting", r"(?:\b[A-Z]{3,}[ ,]+){2}[A-Z]{3,}!"),
)


def cast_votes(voters: Sequence[Voter], term_counts: TermCounts) -> np.ndarray:
    """Return a boolean matrix of which voters fired, with one row per text and one column per voter."""
    return np.stack([voter.fires(term_counts) for voter in voters], axis=1)
