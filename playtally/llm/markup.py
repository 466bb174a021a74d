"""Parse an HTML page into a tree of layout nodes and their text blocks."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by function. Text blocks without a class or id are merged into their container.
_CONTAINER_TAGS = _parse_name_set(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol "
    "section table td th ul"
)
_TEXT_BLOCK_TAGS = _parse_name_set(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p pre "
    "summary tbody tfoot thead tr"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
NO_HEADING_RANK = 7
# Classes and ids on these elements describe their topic rather than their layout role.
_TOPIC_NAMED_TAGS = _parse_name_set("table td th") | HEADING_RANKS.keys()
_NON_CONTENT_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNTERMINATED_TAG = re.compile(r"<[a-z/!?][^>]*", re.IGNORECASE)
_VOID_AND_ROOT_TAGS = _parse_name_set(
    "area base body col embed head html img input link meta param source track wbr"
)
_LINE_BREAK_TAGS = _parse_name_set("br hr")
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _parse_name_set(
    "alert banner complementary contentinfo dialog menu navigation search"
)
_ADVERT_WORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored"
)
_THIRD_PARTY_WORDS = _ADVERT_WORDS | _parse_name_set(
    "comment comments disqus replies respond"
)
_BOILERPLATE_WORDS = _THIRD_PARTY_WORDS | _parse_name_set(
    "banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice popup related share sidebar social subscribe widget"
)
_ARTICLE_WORDS = _parse_name_set("article entry post story")
# Modifier classes such as "has-sidebar" or "tag-cookies" give an element's context, not its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_A-Z]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def digest(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _get_element_identifiers(tag: str, attributes: dict[str, str]) -> str:
    """Return an element's custom tag name (if any), classes and id, excluding modifiers."""
    custom_tag = tag if "-" in tag else ""
    return _QUALIFIER.sub(
        "", f"{custom_tag} {attributes.get('class', '')} {attributes.get('id', '')}"
    )


def _tokenize_identifiers(identifiers: str) -> list[str]:
    return [token.lower() for token in _NAME_WORD.findall(identifiers)]


def _is_inline_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an inline element's identifiers mark it as boilerplate.

    Standard elements are checked only for ad keywords, since a "comment" span is highlighted code.
    """
    if "-" not in tag and "class" not in attributes and "id" not in attributes:
        return False
    keywords = _BOILERPLATE_WORDS if "-" in tag else _ADVERT_WORDS
    return not keywords.isdisjoint(
        _tokenize_identifiers(_get_element_identifiers(tag, attributes))
    )


@dataclass
class Node:
    """A layout container. The same DOM path has the same ``key`` on all pages of a host.

    ``layout`` lists the labels of its child blocks. ``article`` and ``main`` are the indexes of the
    outermost ancestor-or-self of that type, or 0 if there is none. ``declared_furniture`` flags
    boilerplate by tag or ARIA role, ``named_as_furniture`` flags likely boilerplate by identifier,
    and ``named_as_third_party`` flags likely ads or user comments. ``heading`` is the rank of the
    highest-level heading in its own text, and ``links`` lists its link targets.
    """

    key: int
    tag: str = ""
    label: str = ""
    parent: int = 0
    article: int = 0
    main: int = 0
    declared_furniture: bool = False
    named_as_furniture: bool = False
    named_as_third_party: bool = False
    chars: int = 0
    link_chars: int = 0
    heading: int = NO_HEADING_RANK
    layout: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)


class Page(HTMLParser):
    """A parsed HTML page.

    ``nodes`` is in document order, root first. ``blocks`` contains ``(node index, text)`` pairs.
    """

    def __init__(self, host: str, html: str) -> None:
        super().__init__()
        self.nodes = [Node(digest(host))]
        self.blocks: list[tuple[int, str]] = []
        self._text: list[str] = []
        self._siblings: Counter[tuple[int, str]] = Counter()
        # Stack of open elements: (tag, node index, depth of the innermost block at or above it).
        self._open = [("", 0, 0)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._unseen_from = 0
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        # A truncated page may end inside a tag or comment, which must not be emitted as text.
        if not _UNTERMINATED_TAG.fullmatch(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_AND_ROOT_TAGS:
            return
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._end_block()
            if tag in _LINE_BREAK_TAGS:
                return
            self._close_implied(tag)
        depth, (_, node_index, block_depth) = len(self._open), self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_block = tag in _BLOCK_TAGS
        if not is_block and _is_inline_boilerplate(tag, attributes):
            self._end_block()
            is_block = True
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if not self._unseen_from and (is_hidden or tag in _NON_CONTENT_TAGS):
            self._unseen_from = depth
        if is_block:
            block_depth = depth
            node_index = (
                node_index
                if self._unseen_from
                else self._node_for(tag, attributes, node_index)
            )
        if tag == "a" and not self._unseen_from:
            self.nodes[node_index].links.append(attributes.get("href", ""))
        self._open.append((tag, node_index, block_depth))
        self._depths[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._end_block()
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            may_close_blocks = (
                tag in _BLOCK_TAGS or tag == "a" or depth == self._unseen_from
            )
            if may_close_blocks or depth >= self._open[-1][2]:
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._unseen_from:
            self._text.append(data)
            _, node_index, block_depth = self._open[-1]
            if (
                rank := HEADING_RANKS.get(self._open[block_depth][0])
            ) and not data.isspace():
                self.nodes[node_index].heading = min(
                    self.nodes[node_index].heading, rank
                )
            elif self._depths["a"]:
                self.nodes[node_index].link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _close_implied(self, tag: str) -> None:
        while (block_depth := self._open[-1][2]) >= self._unseen_from:
            innermost_tag = self._open[block_depth][0]
            if innermost_tag != "p" and innermost_tag not in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                return
            self._close_from(block_depth)

    def _close_from(self, depth: int) -> None:
        if self._open[-1][2] >= depth:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()
        if self._unseen_from >= depth:
            self._unseen_from = 0

    def _end_block(self) -> None:
        if self._text and not self._unseen_from:
            text = " ".join("".join(self._text).split())
            node_index = self._open[-1][1]
            self._text.clear()
            if text:
                self.blocks.append((node_index, text))
                self.nodes[node_index].chars += len(text)

    def _node_for(self, tag: str, attributes: dict[str, str], parent_index: int) -> int:
        parent = self.nodes[parent_index]
        if tag in _TEXT_BLOCK_TAGS and not attributes:
            parent.layout.append(tag)
            return parent_index
        identifiers = _get_element_identifiers(tag, attributes)
        tokens = _tokenize_identifiers(identifiers)
        # Strip numeric ids, as in "post-123", because they vary between pages.
        label = " ".join(
            [tag, *re.sub(r"(?<=[-_])\d+|\d{3,}", "", identifiers).split()]
        )
        role = attributes.get("role")
        parent.layout.append(label)
        if tag in _TEXT_BLOCK_TAGS and not tokens and not role:
            return parent_index
        # Siblings without identifiers can only be distinguished by position.
        self._siblings[parent_index, label] += not tokens
        index = len(self.nodes)
        is_anchor = (
            tag == "section"
            and len(_tokenize_identifiers(attributes.get("id", ""))) > 1
        )
        if tag in _TOPIC_NAMED_TAGS:
            tokens = []
        elif is_anchor:
            tokens = _tokenize_identifiers(
                _get_element_identifiers(tag, attributes | {"id": ""})
            )
        is_header = tag == "header" or "header" in tokens
        is_page_header = is_header and not (
            parent.article or parent.main or _ARTICLE_WORDS & {*tokens}
        )
        self.nodes.append(
            Node(
                key=digest(
                    f"{label} {self._siblings[parent_index, label]}", parent.key
                ),
                tag=tag,
                label=label,
                parent=parent_index,
                article=parent.article or index * ("article" in (tag, role)),
                main=parent.main or index * ("main" in (tag, role)),
                declared_furniture=tag in _BOILERPLATE_TAGS
                or role in _BOILERPLATE_ROLES,
                named_as_furniture=is_page_header
                or not _BOILERPLATE_WORDS.isdisjoint(tokens),
                named_as_third_party=not _THIRD_PARTY_WORDS.isdisjoint(tokens),
            )
        )
        return index
