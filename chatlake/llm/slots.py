"""Match a page against its host's template to find the content slots."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

TEMPLATE = -2
OUTSIDE = -1


class Template:
    """Token equivalence classes in descending order of confidence, each listing its tokens in document order.

    A slot is the gap between a token and the next token of the same class. ``weights`` maps each token to the
    average amount of text in the slot after it across the host's pages.
    """

    def __init__(
        self, classes: Sequence[Sequence[int]], weights: Mapping[int, int] | None = None
    ) -> None:
        self.classes = classes
        self.weights = weights or {}
        self.places = {
            token: (class_id, rank)
            for class_id, members in enumerate(classes)
            for rank, token in enumerate(members)
        }

    def fit(self, tokens: Sequence[int]) -> tuple[list[int], set[int]]:
        """Return the slot of each token on a page, and the classes that are invalid for that page.

        A class is valid if its tokens appear in order and each occurrence lies within a single slot of any
        enclosing class. A slot is identified by the position of the preceding token. Tokens of valid classes
        get :data:`TEMPLATE`, and tokens not enclosed by any class get :data:`OUTSIDE`.
        """
        invalid_classes: set[int] = set()
        while True:
            slots, invalid_class = self._nest(tokens, invalid_classes)
            if invalid_class is None:
                return slots, invalid_classes
            invalid_classes.add(invalid_class)

    def _nest(
        self, tokens: Sequence[int], ignored_classes: set[int]
    ) -> tuple[list[int], int | None]:
        slots = []
        stack = [(-1, OUTSIDE)]
        expected_ranks = [0] * len(self.classes)
        for position, token in enumerate(tokens):
            class_id, rank = self.places.get(token, (None, 0))
            if class_id is None or class_id in ignored_classes:
                slots.append(stack[-1][1])
                continue
            if rank != expected_ranks[class_id]:
                return slots, class_id
            if rank and (innermost_class := stack.pop()[0]) != class_id:
                return slots, max(class_id, innermost_class)
            expected_ranks[class_id] = (rank + 1) % len(self.classes[class_id])
            if expected_ranks[class_id]:
                stack.append((class_id, position))
            slots.append(TEMPLATE)
        return slots, stack[-1][0] if len(stack) > 1 else None


def slot_weights(
    tokens: Sequence[int], slots: Sequence[int], weights: Sequence[int]
) -> dict[int, int]:
    """Return the weight of the slot after each token. Repeated slots, such as comments, use their maximum weight."""
    slot_totals: Counter[int] = Counter()
    for slot, weight in zip(slots, weights):
        if weight and slot >= 0:
            slot_totals[slot] += weight
    return {
        tokens[slot]: weight for slot, weight in reversed(slot_totals.most_common())
    }
