"""Extract a page's article from the variable slots in its host's template.

Text in an equivalence class is template text. Slots containing links or a few frequently repeated texts are
boilerplate, such as menus, notices and ads. The article is the smallest container holding most of the prose in
the remaining slots, averaged across pages. This finds a short article even next to a long sidebar.

Markup that identifies boilerplate or main content is trusted. If a host has too few pages to infer a
template, each page's own prose lengths are used instead of the averages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from martworks.llm.html_pages import KIND, START, TEXT, Block, Element, Page

# Blocks whose fraction of non-link text is below this threshold are treated as navigation.
MIN_PROSE_SHARE = 0.2
# Repeating classes with at least this many elements are record lists (e.g. comments, teasers) and are down-weighted.
_RECORD_ELEMENTS, _RECORD_WEIGHT = 3, 0.1
# Minimum weight fractions for the article: of the page if marked as content, otherwise of the container's parent.
_MARKED_SHARE, _BOX_SHARE = 0.25, 0.6
_CONTAINER_TAGS = frozenset("body center div html section table tbody td tr".split())


@dataclass(frozen=True)
class Template:
    """A host's template: static text and boilerplate slot tokens, mean prose length per slot, and record-list roles."""

    fixed: set[int]
    prose: dict[int, float]
    in_records: set[int]

    @classmethod
    def of(cls, eq_classes: list[dict]) -> Template:
        template = cls(set(), {}, set())
        totals = {eq_class["vector"]: eq_class["total"] for eq_class in eq_classes}
        for eq_class in eq_classes:
            members = {member["token"]: member for member in eq_class["tokens"]}
            roles = [token for token in members if token & KIND == START]
            template.prose.update(
                {role: members[role]["prose"] or 0.0 for role in roles}
            )
            template.fixed.update(
                token
                for token in members
                if token & KIND == TEXT or members[token]["is_stock"]
            )
            is_repeating = eq_class["total"] > eq_class["support"] and eq_class[
                "total"
            ] != totals.get(eq_class["parent"])
            if is_repeating and len(roles) >= _RECORD_ELEMENTS:
                template.in_records.update(roles)
        return template

    def article(self, page: Page) -> str:
        blocks = [
            block
            for block in page.blocks
            if self._is_data(block, page.elements[block.element])
        ]
        container_idx = _find_article_container(page, self._weights(page, blocks))
        end_idx = next(
            (
                idx
                for idx in range(container_idx + 1, len(page.elements))
                if page.elements[idx].parent < container_idx
            ),
            None,
        )
        subtree = range(len(page.elements))[container_idx:end_idx]
        article_blocks = [block for block in blocks if block.element in subtree]

        # A container selected by weight may hold only the article body, with the headline preceding it.
        headlines = [
            block for block in blocks if page.elements[block.element].tag == "h1"
        ]
        preceding_headlines = [
            block for block in headlines if block.element < container_idx
        ]
        if not page.elements[container_idx].is_marked and not any(
            block.element in subtree for block in headlines
        ):
            article_blocks = preceding_headlines[-1:] + article_blocks
        return " ".join(block.text for block in article_blocks)

    def _is_data(self, block: Block, element: Element) -> bool:
        if element.is_furniture:
            return False
        if element.in_marked and element.tag == "h1":
            return True
        if element.role in self.prose:
            return block.token not in self.fixed and element.role not in self.fixed
        return element.in_marked or block.prose >= MIN_PROSE_SHARE * len(block.text)

    def _weights(self, page: Page, blocks: Sequence[Block]) -> list[float]:
        """Weight each element by summing the mean prose lengths of the slots in its subtree."""
        roles = [page.elements[block.element].role for block in blocks]
        role_counts = Counter(roles)
        weights = [0.0] * len(page.elements)
        for block, role in zip(blocks, roles):
            prose_length = (
                self.prose[role] / role_counts[role]
                if role in self.prose
                else block.prose
            )
            weights[block.element] += prose_length * (
                _RECORD_WEIGHT if role in self.in_records else 1
            )
        for idx in range(len(weights) - 1, 0, -1):
            weights[page.elements[idx].parent] += weights[idx]
        return weights


def _find_article_container(page: Page, weights: Sequence[float]) -> int:
    """Return the index of the element containing the article.

    Prefer an element marked as content if it has enough weight. Otherwise, use the innermost non-repeating
    container that holds most of the weight.
    """
    elements = {
        idx: element for idx, element in enumerate(page.elements) if weights[idx]
    }
    marked_indices = [
        idx
        for idx, element in elements.items()
        if element.is_marked and weights[idx] >= _MARKED_SHARE * weights[0]
    ]
    if marked_indices:
        return max(
            marked_indices,
            key=lambda idx: (elements[idx].tag == "article", weights[idx]),
        )
    container_idx = 0
    role_counts = Counter(element.role for element in elements.values())
    for idx, element in elements.items():
        is_candidate = (
            element.parent == container_idx
            and element.tag in _CONTAINER_TAGS
            and role_counts[element.role] == 1
        )
        if is_candidate and weights[idx] >= _BOX_SHARE * weights[container_idx]:
            container_idx = idx
    return container_idx
