"""A small dataset of synthetic pages and their main text, for training the block classifier.

The pages combine common layouts, from fully semantic markup to plain ``<div>`` elements. The text
is random filler because only its length matters.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ARTICLE_WRAPPERS = (
    "<article>{}</article>",
    "<main><article>{}</article></main>",
    "<main>{}</main>",
    '<div class="post">{}</div>',
)


class _PageBuilder:
    """Builds one synthetic page. ``main`` collects the text of its article blocks."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.main: list[str] = []
        self.marks_article = seed % 2 == 0
        self.marks_furniture = self.random.random() < 0.5
        # An article identified by its markup may be very short and have no surrounding boilerplate.
        self.is_terse = self.marks_article and self.random.random() < 0.4
        self.is_bare = self.marks_article and self.random.random() < 0.25

    def text(self, min_words: int, max_words: int) -> str:
        is_short = self.is_terse and self.random.random() < 0.7
        n_words = self.random.randint(*((1, 4) if is_short else (min_words, max_words)))
        return " ".join(f"w{self.random.getrandbits(32):x}" for _ in range(n_words))

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.text(min_words, max_words)}</a>'

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            self.link(min_words, max_words) for _ in range(self.random.randint(1, 5))
        ]
        return f"<ul><li>{self.random.choice(['<li>', ' ', ' | ']).join(links)}</ul>"

    def furniture(
        self, tag: str, css_class: str, inner_html: str, chance: float = 0.5
    ) -> str:
        if self.is_bare or self.random.random() >= chance:
            return ""
        semantic_html = f'<{tag} class="{css_class}">{inner_html}</{tag}>'
        return semantic_html if self.marks_furniture else f"<div>{inner_html}</div>"

    def prose_furniture(
        self, tag: str, css_class: str, max_words: int, chance: float = 0.4
    ) -> str:
        """Generate prose-like boilerplate, only if the markup distinguishes it from the article."""
        is_distinguishable = self.marks_article or self.marks_furniture
        return self.furniture(
            tag,
            css_class,
            f"<p>{self.text(1, max_words)}</p>",
            chance * is_distinguishable,
        )

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.text(min_words, max_words).split()
        self.main.append(" ".join(words))
        max_linked = len(words) if self.marks_article else len(words) // 4
        n_linked = (
            self.random.randint(0, max_linked) if self.random.random() < 0.2 else 0
        )
        link_text = " ".join(words[:n_linked])
        plain_text = " ".join(words[n_linked:])
        return f'<{tag}><a href="/">{link_text}</a> {plain_text}</{tag}>'

    def article(self) -> str:
        parts = [self.content("h1", 1, 14)] if self.random.random() < 0.6 else []
        if parts and self.marks_article and self.random.random() < 0.3:
            parts = [f"<header>{parts[0]}<p>{self.text(2, 8)}</p></header>"]
        for _ in range(self.random.randint(1, 5)):
            if self.random.random() < 0.5:
                parts.append(self.content(self.random.choice(["h2", "p", "li"]), 1, 12))
            is_short = self.marks_article and self.random.random() < 0.4
            parts.append(self.content("p", *((1, 20) if is_short else (20, 150))))
            if self.marks_furniture:
                parts.append(self.prose_furniture("div", "ad", 30, chance=0.15))
        if self.marks_furniture:
            parts.append(self.furniture("div", "share", self.links(1, 2), chance=0.3))
        wrapper = (
            self.random.choice(_ARTICLE_WRAPPERS)
            if self.marks_article
            else "<div>{}</div>"
        )
        return wrapper.format("".join(parts))

    def html(self) -> str:
        title_tag = (
            "h1" if self.marks_furniture and self.random.random() < 0.5 else "div"
        )
        parts = [
            self.prose_furniture("div", "cookie-notice", 50),
            self.furniture(
                "header", "top", f"<{title_tag}>{self.text(1, 4)}</{title_tag}>"
            ),
            self.furniture("nav", "menu", self.links(1, 3), chance=0.7),
            self.prose_furniture("div", "ad", 25),
            self.article(),
            self.prose_furniture("section", "comments", 90),
            self.furniture(
                "aside", "related", f"<h3>{self.text(1, 3)}</h3>{self.links(3, 12)}"
            ),
            self.prose_furniture("aside", "sidebar", 60),
            self.furniture(
                "footer", "bottom", f"{self.links(1, 2)}<p>{self.text(2, 10)}</p>", 0.6
            ),
        ]
        return f"<html><body>{''.join(parts)}</body></html>"


def generate_example_pages(spark: SparkSession, seeds: range = range(400)) -> DataFrame:
    """Generate one page per seed, with its ``html`` and main ``text`` (one block per line)."""
    rows = [
        {"html": page.html(), "text": "\n".join(page.main)}
        for page in map(_PageBuilder, seeds)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
