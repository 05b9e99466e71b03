"""Flatten a web page into text blocks with word counts, link densities and markup features."""

import re
from collections import Counter
from itertools import count
from typing import NamedTuple

from headwire.llm.markup import Tag, tokenize_html

# Inline elements do not split text, void elements have no content, and invisible ones show no text.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "meter nobr output picture progress q rb rp rt ruby s samp small source span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements whose end tag may be omitted before a sibling with the same tag.
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# Elements, and tokens in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond responses share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Within an article, articles nested in these elements are treated as reader comments.
_COMMENT_CONTAINER_TAGS = set("li ol section ul".split())
# Names with one of these tokens, such as "has-sidebar", describe the layout, not the element.
_LAYOUT_WORDS = set("category has layout no tag with without".split())
_ARTICLE_WORDS = set("article content entry main post story".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """Text between two block-level tags.

    ``in_furniture`` is true inside a boilerplate element. ``article_mark`` scores how strongly the
    markup indicates article content: 3 inside ``<article>``, 2 inside ``<main>``, 1 inside an
    element with a content-like class, id or role, and 0 otherwise.
    """

    text: str
    n_words: int
    link_density: float
    is_headline: bool
    in_header: bool
    in_furniture: bool
    article_mark: int


class _Place(NamedTuple):
    """The markup context that text inherits from its enclosing elements.

    ``furniture`` is the id of the innermost element that looks like boilerplate, or 0 if none does.
    """

    tag: str = ""
    is_hidden: bool = False
    in_link: bool = False
    is_headline: bool = False
    in_header: bool = False
    furniture: int = 0
    article_mark: int = 0

    def entering(
        self, tag: str, attributes: dict[str, str], element_id: int
    ) -> "_Place":
        names = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split()
        token_sets = (
            {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
            for name in names
        )
        tokens = set().union(
            *(token_set for token_set in token_sets if not token_set & _LAYOUT_WORDS)
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        is_comment = (
            tag == "article"
            and self.article_mark == 3
            and self.tag in _COMMENT_CONTAINER_TAGS
        )
        is_boilerplate = (
            is_comment or tag in _BOILERPLATE_TAGS or bool(tokens & _BOILERPLATE_WORDS)
        )
        score = (
            3
            if tag == "article"
            else 2 if is_main else int(bool(tokens & _ARTICLE_WORDS))
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        return _Place(
            tag,
            self.is_hidden or is_hidden or tag in _INVISIBLE_TAGS,
            self.in_link or (tag == "a" and "href" in attributes),
            tag == "h1" or (self.is_headline and tag in _INLINE_TAGS),
            self.in_header or tag == "header" or "header" in tokens,
            0 if is_main else element_id if is_boilerplate else self.furniture,
            max(self.article_mark, score),
        )


class _BlockParser:
    def __init__(self):
        self.blocks: list[tuple[list[str], float, _Place]] = []
        self.numbers = count(1)
        self.places = [_Place()]
        self.n_open: Counter[str] = Counter()
        self.parts: list[tuple[str, _Place]] = []

    def add_tag(self, tag: Tag) -> None:
        # Browsers insert the missing start tag for an unmatched </br> or </p>.
        if tag.opens or (tag.name in ("br", "p") and not self.n_open[tag.name]):
            self.enter(tag.name, tag.attributes())
        if tag.closes:
            self.leave(tag.name)

    def enter(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self.add_text(" ")
        elif (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and not self.places[-1].is_hidden
        ):
            self.end_block()
            self.leave("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.places[-1].tag == tag:
            self.leave(tag)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self.places.append(
                self.places[-1].entering(tag, attributes, next(self.numbers))
            )
            self.n_open[tag] += 1

    def leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if not self.n_open[tag]:
            return
        while True:
            closed = self.places.pop()
            self.n_open[closed.tag] -= 1
            if closed.tag not in _INLINE_TAGS and not closed.is_hidden:
                self.end_block()
            if closed.tag == tag:
                return

    def add_text(self, text: str) -> None:
        if not self.places[-1].is_hidden:
            self.parts.append((text, self.places[-1]))

    def end_block(self) -> None:
        parts, self.parts = self.parts, []
        if words := "".join(text for text, _ in parts).split():
            lengths = [(len(text.strip()), ctx) for text, ctx in parts]
            link_density = sum(n for n, ctx in lengths if ctx.in_link) / sum(
                n for n, _ in lengths
            )
            self.blocks.append((words, link_density, max(lengths)[1]))

    def wrappers(self) -> set[int]:
        """Return the ids of apparent boilerplate elements that actually wrap the page.

        A wrapper, such as a page-wide form, contains a headline and most of the page's words.
        """
        word_counts: Counter[int] = Counter()
        for words, _, ctx in self.blocks:
            word_counts[ctx.furniture] += len(words)
        ids_with_headline = {
            ctx.furniture for *_, ctx in self.blocks if ctx.is_headline
        }
        return ids_with_headline & {
            element_id
            for element_id, n in word_counts.most_common(1)
            if 2 * n > word_counts.total()
        }

    def article_frame(self) -> set[int]:
        """Return the ids of apparent boilerplate elements that actually wrap the main article.

        An example is a layout container named ``sidebar-right``. The article must have a heading
        and more words than the non-boilerplate blocks, which must contain no article or headline.
        """
        content_blocks = [
            (words, ctx) for words, _, ctx in self.blocks if not ctx.furniture
        ]
        if any(ctx.article_mark == 3 or ctx.is_headline for _, ctx in content_blocks):
            return set()
        word_counts: Counter[int] = Counter()
        for words, _, ctx in self.blocks:
            has_heading = (
                ctx.is_headline or ctx.tag == "h2" or ctx.furniture in word_counts
            )
            if ctx.article_mark == 3 and has_heading:
                word_counts[ctx.furniture] += len(words)
        n_content_words = sum(len(words) for words, _ in content_blocks)
        return {
            element_id
            for element_id, n in word_counts.most_common(1)
            if n > n_content_words
        }


def flatten(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for token in tokenize_html(html):
        if isinstance(token, str):
            parser.add_text(token)
        else:
            parser.add_tag(token)
    parser.end_block()
    content_ids = {0} | parser.wrappers() | parser.article_frame()
    return [
        Block(
            text=" ".join(words),
            n_words=len(words),
            link_density=link_density,
            is_headline=ctx.is_headline,
            in_header=ctx.in_header,
            in_furniture=ctx.furniture not in content_ids,
            article_mark=ctx.article_mark,
        )
        for words, link_density, ctx in parser.blocks
    ]
