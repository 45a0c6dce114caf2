"""Parse an HTML page into a tree of layout elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by how they affect text extraction.
HIDDEN_TAGS = {
    "title",
    "script",
    "style",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "select",
}
HIDDEN_TAGS |= {"textarea", "button"}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
VOID_TAGS |= {"param", "track"}
PARAGRAPH_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "pre",
    "blockquote",
    "li",
    "dt",
    "dd",
    "tr",
}
PARAGRAPH_TAGS |= {
    "thead",
    "tbody",
    "tfoot",
    "caption",
    "figcaption",
    "summary",
    "address",
    "br",
    "hr",
}
CONTAINER_TAGS = {
    "ul",
    "ol",
    "dl",
    "table",
    "td",
    "th",
    "figure",
    "details",
    "fieldset",
    "center",
}
MAIN_CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
SECTION_TAGS = {"div", "section", *MAIN_CONTENT_TAGS, *BOILERPLATE_TAGS}

# ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_ROLES = {
    "navigation",
    "banner",
    "contentinfo",
    "complementary",
    "search",
    "form",
    "menu",
}
BOILERPLATE_ROLES |= {"dialog", "alertdialog", "alert"}
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent
    notice popup modal newsletter subscribe nav navbar navigation menu breadcrumb breadcrumbs
    pagination header masthead footer sidebar widget related share social
    comment comments""".split()
)

# Maps each start tag to the open tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}
IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Deeper elements are merged into their ancestor at this depth. Their text is preserved.
MAX_DEPTH = 48


@dataclass(eq=False)
class Element:
    """A node in a page's layout tree.

    Attributes:
        label: the tag plus class and id tokens, without digits, which tend to vary by page.
        furniture: whether this element or an ancestor is marked as boilerplate.
        main: whether this element or an ancestor is marked as main content.
        characters, linked: length of the text directly in this element, in total and inside links.
    """

    label: str
    parent: Element | None = None
    depth: int = 0
    furniture: bool = False
    main: bool = False
    children: list[Element] = field(default_factory=list)
    characters: int = 0
    linked: int = 0


def parse_layout(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Return a page's elements, parents first, and its (element, text) blocks in document order."""
    parser = _LayoutParser()
    # HTMLParser fails on unknown marked sections, so treat them all as comments, as browsers
    # do.
    parser.feed(html.replace("<![", "<!?"))
    parser.close()
    parser.end_block()
    for element in parser.elements[1:]:
        element.furniture |= element.parent.furniture
    return parser.elements, parser.blocks


class _LayoutParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("")]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [("", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._hiding = ""
        self._hiding_depth = 0
        self._in_link = False
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hiding_depth:
            self._hiding_depth += tag == self._hiding
        elif tag in HIDDEN_TAGS:
            self._hiding, self._hiding_depth = tag, 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in PARAGRAPH_TAGS or tag in SECTION_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
            if tag not in VOID_TAGS:
                self._open_block(
                    tag, {name: (value or "").lower() for name, value in attrs}
                )

    def handle_endtag(self, tag: str) -> None:
        if self._hiding_depth:
            self._hiding_depth -= tag == self._hiding
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self.end_block()
            while self._close_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._hiding_depth:
            self._text.append(data)
            if self._in_link:
                self._open[-1][1].linked += len(data.strip())

    def end_block(self) -> None:
        if self._text and (block := " ".join("".join(self._text).split())):
            element = self._open[-1][1]
            element.characters += len(block)
            self.blocks.append((element, block))
        self._text.clear()

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_block()
        element = parent = self._open[-1][1]
        if attributes or tag not in PARAGRAPH_TAGS:
            tokens = re.findall(
                "[a-z]+", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            is_boilerplate = self._is_furniture(tag, tokens, attributes)
            # Inside the main content, lists and tables are treated as part of the body text.
            starts_section = (
                tag in SECTION_TAGS
                or not parent.main
                and (tag in CONTAINER_TAGS or tokens)
            )
            if (
                starts_section
                and parent.depth < MAX_DEPTH
                or is_boilerplate
                and not parent.furniture
            ):
                is_main = (
                    parent.main
                    or tag in MAIN_CONTENT_TAGS
                    or attributes.get("role") == "main"
                )
                element = Element(
                    " ".join([tag, *tokens]),
                    parent,
                    parent.depth + 1,
                    is_boilerplate,
                    is_main,
                )
                parent.children.append(element)
                self.elements.append(element)
        if tag == "main" or tag == "h1" and self._open_tags["article"]:
            self._acquit(element)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _close_block(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _is_furniture(
        self, tag: str, tokens: list[str], attributes: dict[str, str]
    ) -> bool:
        markers = {tag} & BOILERPLATE_TAGS | BOILERPLATE_KEYWORDS.intersection(tokens)
        if self._open_tags["article"]:
            markers.discard("header")
        is_hidden = "hidden" in attributes or re.search(
            r"display:\s*none", attributes.get("style", "")
        )
        return bool(markers or is_hidden or attributes.get("role") in BOILERPLATE_ROLES)

    def _acquit(self, element: Element | None) -> None:
        """Clear the boilerplate flag on an element and its ancestors, as they wrap main content."""
        while element:
            element.furniture, element = False, element.parent
