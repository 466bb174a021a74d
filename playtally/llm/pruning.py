"""Extract a page's main content by pruning subtrees that have low importance on its site.

A node's importance is derived from the entropies in the site tree, and a subtree's importance
combines those of its nodes. Its weight is its typical text length times that importance. Starting
at the root, siblings of the highest-weight subtree are pruned as long as that subtree contains all
the main content. Within the main content, only low-importance containers are removed.

Entropy gives no signal for single-page hosts or for boilerplate that differs on every page, such as
reader comments, so markup hints are used as well. A keyword in an element's name never removes an
ancestor of the main content, or a subtree that the site tree rates as important, unless it
indicates adverts or comments.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from playtally.llm.markup import HEADING_RANKS, NO_HEADING_RANK, Node, Page

# A subtree is negligible if another outweighs it by more than this factor.
_LOW_WEIGHT_THRESHOLD = 4
# Weight multiplier for subtrees with a boilerplate name, used when locating the main content.
_DISCOUNT = 0.2
# Content entropy thresholds: the maximum for constant text and the minimum for ordinary prose.
_CONSTANT, _PROSE = 0.1, 0.5
# Smoothing terms: repetition across m pages has confidence (m - 1) / (m - 1 + smoothing).
_DOUBT, _DOUBT_IN_STORY = 0.5, 3
# These tags tend to hold few distinct words, so their entropy is uninformative in the main content.
_SHORT_TEXT_TAGS = {"dl", "ol", "pre", "table", "td", "th", "ul"}


class SiteNode(NamedTuple):
    """Statistics for one site tree node. The defaults treat an unseen node as fully unique."""

    mean_chars: float
    n_pages: float = 1
    content: float = 1
    variety: float = 0

    def believed(self, importance: float, smoothing: float) -> float:
        """Smooth ``importance`` toward 1 to allow for repetition by chance."""
        return 1 - (1 - importance) * (self.n_pages - 1) / (
            self.n_pages - 1 + smoothing
        )


def _sum_subtrees(nodes: list[Node], values: Sequence[float]) -> list[float]:
    sums = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        sums[nodes[idx].parent] += sums[idx]
    return sums


def flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Flag the nodes that cannot be main content, however much their text varies.

    Name hints are ignored on nodes that contain declared main content, and a form that wraps the
    entire page is not flagged.
    """
    chars = _sum_subtrees(nodes, [node.chars for node in nodes])
    n_nodes = _sum_subtrees(nodes, [1] * len(nodes))
    is_content_marker = [
        node.heading == 1 or idx in (node.article, node.main)
        for idx, node in enumerate(nodes)
    ]
    n_content_markers = _sum_subtrees(nodes, is_content_marker)
    flags = [False]
    for idx, node in enumerate(nodes[1:], 1):
        wraps_page = chars[idx] == chars[0] and (
            n_content_markers[idx] or n_nodes[idx] > 2
        )
        is_form = node.tag == "form" and not wraps_page
        is_third_party = node.named_as_third_party and not n_content_markers[idx]
        flags.append(
            flags[node.parent] or node.declared_furniture or is_form or is_third_party
        )
    return flags


class _SubtreeStats:
    """A page's nodes with the importance, weight and highest-level heading of each subtree."""

    def __init__(
        self,
        page: Page,
        tree: Mapping[int, Sequence],
        min_importance: float,
        use_markup: bool,
    ) -> None:
        self.nodes = page.nodes
        self._min_importance = min_importance
        self._use_markup = use_markup
        self._site = [
            SiteNode(*tree.get(node.key, [node.chars])) for node in self.nodes
        ]
        self._n_nodes = self._sums([1] * len(self.nodes))
        self._chars = self._sums([node.chars for node in self.nodes])
        self._link_chars = self._sums([node.link_chars for node in self.nodes])
        self._is_furniture = (
            flag_boilerplate(self.nodes) if use_markup else [False] * len(self.nodes)
        )
        self.importance = self._composite_importance()
        self._own_weights, self._own_headings = self._weighed()
        self._weights, self._headings = self._sums(self._own_weights), list(
            self._own_headings
        )
        for idx in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[idx].parent
            self._headings[parent] = min(self._headings[parent], self._headings[idx])

    def _sums(self, values: Sequence[float]) -> list[float]:
        return _sum_subtrees(self.nodes, values)

    def _branch(self, root: int) -> range:
        return range(root, root + self._n_nodes[root])

    def _children(self, root: int) -> list[int]:
        children, idx = [], root + 1
        while idx in self._branch(root):
            children.append(idx)
            idx += self._n_nodes[idx]
        return children

    def _composite_importance(self) -> list[float]:
        """Return each subtree's mean content entropy, boosted by layout variety above its text."""
        repeated_chars = [0.0] * len(self.nodes)
        importance = [1.0] * len(self.nodes)
        for idx in range(len(self.nodes) - 1, -1, -1):
            node, site = self.nodes[idx], self._site[idx]
            subtree_repeated = (
                repeated_chars[idx] + node.chars * (1 - site.content)
            ) * (1 - site.variety)
            importance[idx] -= subtree_repeated / max(self._chars[idx], 1)
            repeated_chars[node.parent] += subtree_repeated
        return importance

    def _is_named_away(self, idx: int) -> bool:
        node = self.nodes[idx]
        if not (self._use_markup and node.named_as_furniture):
            return False
        is_important = self.importance[idx] >= self._min_importance * _PROSE
        is_prose = 2 * self._link_chars[idx] < self._chars[idx]
        is_likely_content = self._site[0].n_pages > 1 and is_important and is_prose
        return node.named_as_third_party or not is_likely_content

    def _weighed(self) -> tuple[list[float], list[int]]:
        """Return the weight of each node's own non-link text, and its heading rank if it varies."""
        chars_by_key = Counter()
        multipliers = [1.0] * len(self.nodes)
        weights = []
        headings = []
        for node in self.nodes:
            chars_by_key[node.key] += node.chars
        for idx, (node, site) in enumerate(zip(self.nodes, self._site)):
            node_multiplier = (
                0
                if self._is_furniture[idx]
                else _DISCOUNT if self._is_named_away(idx) else 1
            )
            multipliers[idx] = min(multipliers[node.parent], node_multiplier)
            length_scale = (
                site.mean_chars / max(chars_by_key[node.key], 1)
                if site.n_pages > 1
                else 1
            )
            importance = site.believed(
                1 - (1 - site.content) * (1 - site.variety), _DOUBT
            )
            weights.append(
                multipliers[idx]
                * importance
                * length_scale
                * max(node.chars - node.link_chars, 0)
            )
            text_varies = (
                site.content > _CONSTANT if site.n_pages > 1 else self._use_markup
            )
            headings.append(
                node.heading
                if multipliers[idx] == 1 and text_varies
                else NO_HEADING_RANK
            )
        return weights, headings

    def _narrowed(self, root: int) -> int | None:
        """Return the child that contains all of a subtree's main content, or ``None``."""
        weights = self._weights
        root_weight = self._own_weights[root]
        children = [idx for idx in self._children(root) if weights[idx]]
        if not children or (
            root and root_weight and self._site[root].content > _CONSTANT
        ):
            return None
        best_child = max(children, key=weights.__getitem__)
        siblings = [idx for idx in children if idx != best_child]
        if any(self._continues(best_child, idx) for idx in siblings):
            return None
        preceding = [idx for idx in siblings if idx < best_child]
        preceding_heading = min(
            [self._own_headings[root], *(self._headings[idx] for idx in preceding)]
        )

        def are_negligible(indices: list[int]) -> bool:
            return (
                _LOW_WEIGHT_THRESHOLD
                * max([root_weight, *(weights[idx] for idx in indices)])
                < weights[best_child]
            )

        if self._headings[best_child] < preceding_heading:
            has_all_content = self._headings[best_child] == 1 or are_negligible(
                preceding
            )
        else:
            is_template = (
                self._site[root].n_pages > 1 and self._site[root].variety < _PROSE
            )
            has_all_content = (
                preceding_heading == NO_HEADING_RANK
                and is_template
                and are_negligible(siblings)
            )
        return best_child if has_all_content or not (root_weight or siblings) else None

    def _continues(self, idx: int, sibling: int) -> bool:
        """Check whether a sibling is another section of the same kind, ignoring bare containers."""
        first = self.nodes[idx]
        second = self.nodes[sibling]
        is_same_kind = (
            first.tag == second.tag == "section"
            or first.label == second.label != first.tag
        )
        return (
            is_same_kind
            and self.importance[sibling] >= self._min_importance * self.importance[idx]
        )

    def _declared_article(self) -> int:
        """Return the index of the most likely main article, or 0 if there is none.

        Sibling articles with the same label are penalized as likely teasers or comments.
        """
        articles = [
            idx for idx, node in enumerate(self.nodes) if idx == node.article > 0
        ]
        sibling_counts = Counter(
            (self.nodes[idx].parent, self.nodes[idx].label) for idx in articles
        )

        def score_article(idx: int) -> tuple[bool, float]:
            weight = self._weights[idx] * (
                _LOW_WEIGHT_THRESHOLD if self._headings[idx] < NO_HEADING_RANK else 1
            )
            n_similar = sibling_counts[self.nodes[idx].parent, self.nodes[idx].label]
            return self._headings[idx] == 1, weight / n_similar

        return max(
            (idx for idx in articles if not self._is_furniture[idx]),
            key=score_article,
            default=0,
        )

    def story(self) -> int:
        """Return the root of the smallest subtree that contains all the main content."""
        main_indices = (
            node.main for node in self.nodes if node.main and self._weights[node.main]
        )
        root = next(main_indices, 0) if self._use_markup else 0
        while child := self._narrowed(root):
            root = child
        if not (self._use_markup and (article := self._declared_article())):
            return root
        # Prefer the article unless the headline is outside it or higher-weight content comes first.
        outside = [
            idx for idx in self._branch(root) if idx not in self._branch(article)
        ]
        preceding_heading = min(
            (self._own_headings[idx] for idx in outside if idx < article),
            default=NO_HEADING_RANK,
        )
        outweighs_article = (
            sum(self._own_weights[idx] for idx in outside) > self._weights[article]
        )
        has_outside_headline = self._headings[article] > 1 and 1 in (
            self._own_headings[idx] for idx in outside
        )
        has_preceding_content = outweighs_article and preceding_heading <= min(
            self._headings[article], NO_HEADING_RANK - 1
        )
        return root if has_outside_headline or has_preceding_content else article

    def kept(self, root: int) -> set[int]:
        """Return the main content nodes that remain after pruning low-importance containers."""
        max_weight_idx = max(self._branch(root), key=self._own_weights.__getitem__)
        threshold = self._min_importance * max(
            self._site[max_weight_idx].content, _PROSE
        )
        n_short_text = self._sums(
            [not _SHORT_TEXT_TAGS.isdisjoint([n.tag, *n.layout]) for n in self.nodes]
        )

        def is_important(idx: int) -> bool:
            if root and (
                n_short_text[idx]
                or self.nodes[idx].tag in HEADING_RANKS
                or self._headings[idx] == 1
            ):
                return True
            is_menu = not root and self._link_chars[idx] >= self._chars[idx]
            smoothing = _DOUBT_IN_STORY if root else _DOUBT
            return (
                not is_menu
                and self._site[idx].believed(self.importance[idx], smoothing)
                >= threshold
            )

        retained = {root}
        for idx in self._branch(root)[1:]:
            if self.nodes[idx].parent in retained and not self._is_furniture[idx]:
                if max_weight_idx in self._branch(idx) or (
                    is_important(idx) and not self._is_named_away(idx)
                ):
                    retained.add(idx)
        return retained


def extract_page_text(
    page: Page,
    tree: Mapping[int, Sequence[float]],
    min_importance: float,
    use_markup: bool,
) -> str:
    """Return the page's text after pruning. ``tree`` maps node keys to ``SiteNode`` fields."""
    stats = _SubtreeStats(page, tree, min_importance, use_markup)
    retained = stats.kept(stats.story())
    return " ".join(text for node, text in page.blocks if node in retained)
