"""A single-pass, error-tolerant HTML parser for text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{99,};?")

# Void elements (no content), inline elements, and elements that do not render prose.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_CONTAINER_TAGS = {
    "",
    "html",
    "body",
    "main",
    "article",
    "section",
    "div",
    "td",
    "form",
}
# Open block elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}


@dataclass(eq=False)
class Element:
    """An HTML element whose subtree spans the indices from ``number`` to ``last``.

    ``container`` is the nearest ancestor that groups blocks, and ``divisions`` is the ``div``
    nesting depth. Both include the element itself.
    """

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    number: int
    last: int = 2**62
    in_link: bool = False
    silent: bool = False

    def __post_init__(self) -> None:
        self.container = self if self.tag in _CONTAINER_TAGS else self.parent.container
        self.divisions = (self.parent.divisions if self.parent else 0) + (
            self.tag == "div"
        )


@dataclass(eq=False)
class Block:
    """A contiguous run of text directly inside a block element."""

    element: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into block elements (parents first) and visible text blocks in document order."""
    root = Element("", {}, None, 0)
    elements, blocks = [root], [Block(root)]
    # The stack pairs each open element with the block element that owns its text.
    # `open_indices` maps each tag to the stack indices of its open elements.
    stack = [(root, root)]
    open_indices = defaultdict(list)

    def close_element(tag: str) -> None:
        for _ in range(len(stack) - open_indices[tag][-1]):
            element = stack.pop()[0]
            element.last = len(elements) - 1
            open_indices[element.tag].pop()

    for token in _MARKUP.finditer(html.removeprefix("\N{BYTE ORDER MARK}")):
        (current, block), tag = stack[-1], (token["tag"] or "").lower()
        in_hidden_inline = (
            current.silent
            and not block.silent
            and not (token["end"] and tag == block.tag)
        )
        is_inline = tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS or in_hidden_inline
        if token["text"] and not current.silent:
            text = unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", token["text"])
            )
            blocks[-1].parts.append(text)
            blocks[-1].link_chars += (
                len(" ".join(text.split())) if current.in_link else 0
            )
        elif tag in ("br", "hr"):
            blocks[-1].parts.append(" ")
        if (
            not tag
            or tag in _VOID_TAGS
            or (tag in _NON_TEXT_TAGS and token["attributes"].endswith("/"))
        ):
            continue
        if not token["end"]:
            while not is_inline and (
                block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element(block.tag)
                current, block = stack[-1]
            new_element = _build_element(
                tag, token["attributes"], current, block, len(elements)
            )
            open_indices[tag].append(len(stack))
            stack.append((new_element, block if is_inline else new_element))
            elements += [] if is_inline else [new_element]
        elif open_indices[tag] and (
            tag not in _INLINE_TAGS or stack[open_indices[tag][-1]][1] is block
        ):
            close_element(tag)
        if stack[-1][1] is not blocks[-1].element or not is_inline:
            blocks.append(Block(stack[-1][1]))

    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return elements, [block for block in blocks if block.text]


def _build_element(
    tag: str, raw_attributes: str, parent: Element, block_parent: Element, index: int
) -> Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    )
    in_link = "href" in attributes if tag == "a" else parent.in_link
    suppress_text = parent.silent or is_hidden or tag in _NON_TEXT_TAGS
    return Element(
        tag, attributes, block_parent, index, in_link=in_link, silent=suppress_text
    )
