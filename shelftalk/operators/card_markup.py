"""Extract product containers from an HTML page.

This module runs inside Spark tasks and is pickled by value, so it imports nothing else from the
package.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


@dataclass(frozen=True)
class CardMarkup:
    """Selectors for a shop's product cards. Classes match as substrings of a div's class."""

    # Tried in order until one matches containers on the page.
    container_classes: tuple[str, ...] = ("ProductCard", "browse-ProductCard")
    title_class: str = "ProductCard-title"
    price_test_id: str = "ProductPrice"
    price_class: str = "ProductCard-price"


@dataclass
class _Element:
    """An HTML element and its range of text nodes. Containers also store fields in ``parts``."""

    tag: str
    start: int
    end: int | None = None
    parts: dict | None = None
    classes: str = ""


class _ContainerParser(HTMLParser):
    """Single-pass parser that records each container's first matching descendant per field."""

    def __init__(self, markup: CardMarkup, container_class: str) -> None:
        super().__init__()
        self.markup = markup
        self.container_class = container_class
        self.containers: list[_Element] = []
        self.texts: list[str] = []
        self.unfinished_text: list[str] = []
        self.open_elements: list[_Element] = []
        self.open_containers: list[_Element] = []
        self.open_tags: Counter[str] = Counter()

    def read(self, html: str) -> None:
        self.feed(html)
        # If the page is truncated inside a tag or comment, do not flush the remainder as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_text()

    def find(self, html: str) -> list[dict[str, str]]:
        self.read(html)
        return [
            {
                name: "".join(self.texts[field.start : field.end])
                for name, field in container.parts.items()
            }
            for container in self.containers
        ]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_text()
        if tag in VOID_TAGS:
            return
        element = _Element(tag, len(self.texts))
        self.open_elements.append(element)
        self.open_tags[tag] += 1
        if (
            tag == "span"
            and dict(attrs).get("data-testid") == self.markup.price_test_id
        ):
            self._offer("span_price", element)
        elif tag == "div":
            classes = dict(attrs).get("class") or ""
            if self.markup.title_class in classes:
                self._offer("title", element)
            if self.markup.price_class in classes:
                self._offer("div_price", element)
            if self.container_class in classes:
                element.parts, element.classes = {}, classes
                self.containers.append(element)
                self.open_containers.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        while self.open_tags[tag]:
            element = self.open_elements.pop()
            element.end = len(self.texts)
            self.open_tags[element.tag] -= 1
            if element.parts is not None:
                self.open_containers.pop()
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.open_containers and self.open_elements[-1].tag not in (
            "script",
            "style",
        ):
            self.unfinished_text.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _offer(self, name: str, element: _Element) -> None:
        # If a container already has this field, so do all of its enclosing containers.
        for container in reversed(self.open_containers):
            if name in container.parts:
                break
            container.parts[name] = element

    def _end_text(self) -> None:
        if self.unfinished_text:
            self.texts.append("".join(self.unfinished_text).strip())
            self.unfinished_text.clear()


def find_containers(html: str | None, markup: CardMarkup) -> list[dict[str, str]]:
    """Return a mapping of field name to text for each container, in document order."""
    for container_class in markup.container_classes:
        if containers := _ContainerParser(markup, container_class).find(html or ""):
            return containers
    return []


def extract_class_texts(html: str | None, max_length: int) -> list[tuple[str, str]]:
    """Return (class name, text) pairs for each div with 1 to ``max_length`` characters of text."""
    parser = _ContainerParser(CardMarkup(), container_class="")
    parser.read(html or "")
    offsets = [0, *accumulate(map(len, parser.texts))]
    class_texts = []
    for div in parser.containers:
        if (
            0
            < offsets[-1 if div.end is None else div.end] - offsets[div.start]
            <= max_length
        ):
            text = "".join(parser.texts[div.start : div.end])
            class_texts += [
                (name, text) for name in set(re.findall(r"[^ \t\n\f\r]+", div.classes))
            ]
    return class_texts
