"""Parse an HTML page into text blocks, skipping elements whose markup indicates boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements have no content or end tag; items are implicitly closed by the next of the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose content is not readable page text.
_NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Names with one of these words, like 'has-sidebar' or 'tag-cookies', don't indicate boilerplate.
_MODIFIER_KEYWORDS = frozenset("category has no tag with".split())


@dataclass(frozen=True)
class Block:
    """A text block, with the tag of its enclosing element and a numeric id for its parent."""

    text: str
    link_density: float
    tag: str
    parent: int
    in_article: bool


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass(frozen=True)
class _Scope:
    """Parser state inside an open element.

    ``unseen`` flags hidden or non-content elements, and ``furniture`` flags boilerplate.
    """

    tag: str = ""
    block_tag: str = ""
    block_number: int = 0
    parent_number: int = 0
    unseen: bool = False
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._scopes, self._open = [_Scope()], Counter()
        self._parts = []
        self._link_chars = 0
        self._blocks_begun = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._scopes[-1].block_tag
            if enclosing_tag == "p" or (enclosing_tag == tag and tag in _ITEM_TAGS):
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._scopes.append(self._scope_inside(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            if self._scopes[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open[self._scopes.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not (scope.unseen or scope.furniture):
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if scope.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip '<![...>' as browsers do; the base class raises on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._parts:
            return
        scope = self._scopes[-1]
        text = " ".join("".join(self._parts).split())
        if text:
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    scope.block_tag,
                    scope.parent_number,
                    scope.in_article,
                )
            )
        self._parts, self._link_chars = [], 0

    def _scope_inside(self, tag: str, attributes: dict[str, str | None]) -> _Scope:
        outer = self._scopes[-1]
        boilerplate_hints = _find_boilerplate_keywords(attributes) | (
            _BOILERPLATE_TAGS & {tag}
        )
        if outer.in_article:
            boilerplate_hints.discard(
                "header"
            )  # A header inside an article contains its title.
        is_main = "main" in (tag, attributes.get("role"))
        scope = replace(
            outer,
            tag=tag,
            unseen=outer.unseen or tag in _NON_CONTENT_TAGS or "hidden" in attributes,
            furniture=not (is_main or tag in ("html", "body"))
            and (outer.furniture or bool(boilerplate_hints)),
            in_article=outer.in_article or is_main or tag == "article",
            in_link=outer.in_link or (tag == "a" and "href" in attributes),
        )
        if tag not in _BLOCK_TAGS:
            return scope
        self._blocks_begun += 1
        block_ids = {
            "block_number": self._blocks_begun,
            "parent_number": outer.block_number,
        }
        return replace(scope, block_tag=tag, **block_ids)


def _find_boilerplate_keywords(attributes: dict[str, str | None]) -> set[str]:
    keywords = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if words.isdisjoint(_MODIFIER_KEYWORDS):
            keywords |= words & _BOILERPLATE_KEYWORDS
    return keywords
