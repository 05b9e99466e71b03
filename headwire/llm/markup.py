"""HTML tokenizer that runs in linear time, even on malformed input.

As in a browser, an unclosed tag, comment or script extends to the end of the page. Python's
built-in parser instead rescans after each unclosed opening, which takes minutes on 100 KB of them.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_MARKUP_PATTERN = re.compile(
    rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[^=/>]++|{_ATTRIBUTE_VALUE_PATTERN}|/(?!>))*+)(/?)>?"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    rf"([^\s/=]++)\s*+({_ATTRIBUTE_VALUE_PATTERN})?", re.ASCII
)

# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"(?i)</{name}[\s/>]|\Z")
    for name in ("script", "style", "textarea")
}

# Truncate numeric character references to eight digits, which already exceeds the Unicode range.
# Python's int conversion rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Tag(NamedTuple):
    """An HTML tag with a lower-cased ``name``. Self-closing tags set ``opens`` and ``closes``."""

    name: str
    opens: bool
    closes: bool
    attribute_text: str = ""

    def attributes(self) -> dict[str, str]:
        """Return unquoted values keyed by lower-cased name, keeping the first of any duplicates."""
        matches = reversed(_ATTRIBUTE_PATTERN.findall(self.attribute_text))
        return {name.lower(): value[1:].strip().strip("\"'") for name, value in matches}


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def tokenize_html(page: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text in document order.

    Skips comments, declarations and the content of script, style and textarea elements.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            yield _decode_entities(page[position : match.start()])
        position = match.end()
        closing, name, attribute_text, self_closing = match.groups()
        if name:
            tag = Tag(
                name.lower(), not closing, bool(closing or self_closing), attribute_text
            )
            yield tag
            if tag.name in _RAW_TEXT_END_PATTERNS and not tag.closes:
                position = (
                    _RAW_TEXT_END_PATTERNS[tag.name].search(page, position).start()
                )
    if position < len(page):
        yield _decode_entities(page[position:])
