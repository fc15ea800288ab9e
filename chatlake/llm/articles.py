"""Extract a page's main text from the content slots of its host's template."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from chatlake.llm.markup import Element, PageToken
from chatlake.llm.slots import TEMPLATE, Template, slot_weights

# Weight multipliers for text next to the headline and for text in a non-repeating element (unlike comments).
_HEADLINE_BONUS = 3
_SINGLE_BONUS = 2
# A later slot continues the article if its typical weight is at least this fraction of the main slot's.
_CONTINUATION_SHARE = 0.25
_PAGE_START, _PAGE_END = -4, -2


def text_weights(page_tokens: Sequence[PageToken]) -> list[int]:
    """Return each token's contribution to its slot's main-content score.

    If the page has an article element, only text inside articles is weighted.
    """
    content = [page_token for page_token in page_tokens if not page_token.furniture]
    has_article = any(page_token.inside.article for page_token in content)
    headline_parents = {
        page_token.inside.parent for page_token in content if page_token.tag == "h1"
    }
    token_counts = Counter(page_token.token for page_token in content)

    def compute_weight(page_token: PageToken) -> int:
        if (
            not page_token.plain
            or page_token.furniture
            or (has_article and not page_token.inside.article)
        ):
            return 0
        bonus = _HEADLINE_BONUS if page_token.inside in headline_parents else 1
        return (
            page_token.plain
            * bonus
            * (_SINGLE_BONUS if token_counts[page_token.inside.role] < 2 else 1)
        )

    return list(map(compute_weight, page_tokens))


def main_text(page_tokens: Sequence[PageToken], template: Template) -> str:
    """Extract the headline and the text of the element containing the highest-weighted slot, without boilerplate.

    If the host's template does not match the page, fall back to a template of the tags that occur once on it.
    """
    token_ids = [page_token.token for page_token in page_tokens]
    weights = text_weights(page_tokens)
    slots, _ = template.fit(token_ids)
    is_template = [slot == TEMPLATE for slot in slots]
    body_start_id = _find_body_start_token(page_tokens, slots, weights, template)
    body_positions = (
        _fallback_body_positions(token_ids, weights)
        if body_start_id is None
        else _slot_positions(body_start_id, token_ids, slots, weights)
    )
    main_positions = _container_positions(page_tokens, weights, body_positions)
    if body_positions and body_start_id is not None:
        main_positions.difference_update(
            _side_slot_positions(
                page_tokens, template, body_start_id, body_positions[0]
            )
        )

    text_positions = [
        i
        for i, page_token in enumerate(page_tokens)
        if page_token.text and not (page_token.furniture or page_token.is_link_list)
    ]
    selected = [i for i in text_positions if i in main_positions]
    # If template text makes up most of a full article, the host's pages are duplicates and it is not boilerplate.
    full_weight = max(
        sum(weights[i] for i in selected), template.weights.get(body_start_id, 0)
    )
    if 2 * sum(weights[i] for i in selected if is_template[i]) < full_weight:
        selected = [
            i for i in selected if not is_template[i] or page_tokens[i].tag == "h1"
        ]
    if not any(page_tokens[i].tag == "h1" for i in selected):
        start = min(main_positions, default=len(page_tokens))
        selected = [
            i
            for i in text_positions
            if page_tokens[i].tag == "h1" and not is_template[i] and i < start
        ][-1:] + selected
    return " ".join(page_tokens[i].text for i in selected)


def _find_body_start_token(
    page_tokens: Sequence[PageToken],
    slots: Sequence[int],
    weights: Sequence[int],
    template: Template,
) -> int | None:
    """Return the id of the token that precedes the template's highest-weighted slot.

    If that slot is empty on this page, prefer a non-empty slot in the same element.
    """
    slot_starts = [
        i
        for i, slot in enumerate(slots)
        if slot == TEMPLATE and page_tokens[i].token in template.weights
    ]
    slot_starts.sort(key=lambda i: -template.weights[page_tokens[i].token])
    filled_slots = {slot for slot, weight in zip(slots, weights) if weight}
    candidates = (
        i
        for i in slot_starts
        if i in filled_slots
        and page_tokens[i].inside is page_tokens[slot_starts[0]].inside
    )
    return page_tokens[next(candidates, slot_starts[0])].token if slot_starts else None


def _slot_positions(
    start_token_id: int | None,
    token_ids: Sequence[int],
    slots: Sequence[int],
    weights: Sequence[int],
) -> list[int]:
    return [
        i
        for i, slot in enumerate(slots)
        if weights[i] and slot >= 0 and token_ids[slot] == start_token_id
    ]


def _fallback_body_positions(
    token_ids: Sequence[int], weights: Sequence[int]
) -> list[int]:
    token_ids, weights = [_PAGE_START, *token_ids, _PAGE_END], [0, *weights, 0]
    singleton_tags = [
        token_id
        for token_id, count in Counter(token_ids).items()
        if count == 1 and token_id % 2 == 0
    ]
    slots, _ = Template([singleton_tags]).fit(token_ids)
    scores = slot_weights(token_ids, slots, weights)
    return [
        i - 1
        for i in _slot_positions(
            max(scores, key=scores.get, default=None), token_ids, slots, weights
        )
    ]


def _container_positions(
    page_tokens: Sequence[PageToken],
    weights: Sequence[int],
    body_positions: Sequence[int],
) -> set[int]:
    """Return the token positions of the article element with the most body weight.

    Falls back to the smallest element containing the whole body, plus any elements with the same name and role.
    """
    article_weights: Counter[Element | None] = Counter()
    for i in body_positions or (
        i
        for i, page_token in enumerate(page_tokens)
        if weights[i] and page_token.inside.article
    ):
        article_weights[page_tokens[i].inside.article] += weights[i]
    if article := max(article_weights, key=article_weights.get, default=None):
        return set(range(article.start, article.stop))
    if not body_positions:
        return set()
    element = page_tokens[body_positions[0]].inside
    while element.stop <= body_positions[-1]:
        element = element.parent
    containers = (
        [
            page_token.inside
            for page_token in page_tokens
            if page_token.token == element.role
        ]
        if element.named
        else [element]
    )
    return {
        i for container in containers for i in range(container.start, container.stop)
    }


def _side_slot_positions(
    page_tokens: Sequence[PageToken],
    template: Template,
    body_start_id: int,
    body_start_pos: int,
) -> Iterator[int]:
    """Yield the positions in template elements that always appear alongside the body, such as bylines or comments.

    Skips prose directly inside such an element if it precedes the body or has enough weight to continue it.
    """
    slot_start_ids = set(template.classes[template.places[body_start_id][0]])
    body_element = next(
        page_token.inside
        for page_token in page_tokens
        if page_token.token == body_start_id
    )
    slot_start = None
    for i, page_token in enumerate(page_tokens):
        if page_token.token in slot_start_ids:
            slot_start = page_token
        elif slot_start and slot_start.inside is not body_element:
            is_continuation = (
                template.weights.get(slot_start.token, 0)
                >= _CONTINUATION_SHARE * template.weights[body_start_id]
            )
            if not (
                page_token.is_prose
                and page_token.inside is slot_start.inside
                and (i < body_start_pos or is_continuation)
            ):
                yield i
