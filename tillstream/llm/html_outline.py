"""Parse an HTML page into layout nodes and their text blocks. The parser is lenient and accepts any string."""

import re
import string
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags, grouped by how the parser handles them.
RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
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
    "param",
    "source",
    "track",
    "wbr",
}
IGNORED_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
CONTAINER_TAGS = {
    "article",
    "center",
    "div",
    "main",
    "section",
    "td",
    *BOILERPLATE_TAGS,
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = {
    *(
        "address",
        "blockquote",
        "caption",
        "dd",
        "details",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "legend",
    ),
    *(
        "li",
        "ol",
        "p",
        "pre",
        "summary",
        "table",
        "th",
        "tr",
        "ul",
        *HEADING_TAGS,
        *CONTAINER_TAGS,
    ),
}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# Words in class, id and role attributes that commonly indicate boilerplate.
BOILERPLATE_WORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "alert",
        "banner",
        "breadcrumb",
        "breadcrumbs",
        "comment",
        "comments",
    ),
    *(
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
        "dialog",
        "footer",
        "header",
        "masthead",
    ),
    *(
        "menu",
        "modal",
        "nav",
        "navbar",
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
    ),
    *(
        "related",
        "replies",
        "reply",
        "share",
        "sidebar",
        "social",
        "sponsor",
        "sponsored",
        "subscribe",
        "widget",
    ),
}
# Classes like "has-sidebar" or "tag-cookies" describe the content, not the element's role.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# A header with one of these words belongs to the article.
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# Matches one word of a class or id in any common case style. A generated name such as "c8ad3" is one word.
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# Matches a comment, tag or declaration, any of which may be truncated at the end of the input.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# A decimal character reference longer than any code point. Python's int conversion rejects thousands of digits.
LONG_REFERENCE_PATTERN = re.compile(r"&#([0-9]{9,})")

# Containers nested deeper than this are merged into their parent node. Their text is preserved.
MAX_NODE_DEPTH = 48


def _decode_references(text: str) -> str:
    """Decode HTML character references, truncating long decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, so truncation does not change the result.
    """
    if "&#" in text:
        text = LONG_REFERENCE_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    return unescape(text)


@dataclass(eq=False)
class Node:
    """A node in the layout tree. Paragraphs, headings and lists without a class belong to the enclosing node.

    `trail` is the path from the root, built from tags and classes, so every ancestor's path is a prefix of it.
    `is_furniture` flags the node as boilerplate.
    """

    parent: "Node | None"
    tag: str
    trail: str
    ordinal: int = 0
    depth: int = 0
    article_trail: str | None = None
    is_furniture: bool = False
    has_headline: bool = False
    link_chars: int = 0
    texts: list[str] = field(default_factory=list)
    style: list[str] = field(default_factory=list)
    children: Counter[str] = field(default_factory=Counter)

    @property
    def container(self) -> "Node":
        """This node if it is a container or the root; otherwise (e.g. a `<p>` with a class) its enclosing container."""
        return (
            self
            if self.parent is None or self.tag in CONTAINER_TAGS
            else self.parent.container
        )


@dataclass(frozen=True, slots=True)
class _Element:
    tag: str
    node: Node
    is_unread: bool


class Outline:
    """A parsed page: its `nodes`, parents before children, and its `blocks` as (node, text) in document order."""

    def __init__(self, html: str):
        self.nodes = [Node(None, "body", "/")]
        self.blocks: list[tuple[Node, str]] = []
        self._open = [_Element("body", self.nodes[0], False)]
        self._places: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._read(html)
        self._spare_wrappers()

    def _read(self, html: str) -> None:
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unread:
            self._pieces.append(_decode_references(text))
            if self._places.get("a"):
                self._open[-1].node.link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._open[-1].node
            node.texts.append(text)
            node.has_headline |= bool(self._places.get("h1"))
            self.blocks.append((node, text))
        self._pieces = []

    def _innermost(self, tags) -> int:
        """Return the stack index of the innermost open element matching one of `tags`, or 0 if there is none."""
        return max(
            (self._places[tag][-1] for tag in tags if self._places.get(tag)), default=0
        )

    def _close_from(self, index: int) -> None:
        while len(self._open) > index > 0:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._places[self._open.pop().tag].pop()

    def _end(self, tag: str) -> None:
        if tag in ("br", "p"):
            self._end_block()
        index = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        # An inline end tag, such as a misnested </b>, must not close a block element opened inside it.
        if (
            tag in BLOCK_TAGS
            or tag in IGNORED_TAGS
            or index == len(self._open) - 1
            or index > self._innermost(BLOCK_TAGS)
        ):
            self._close_from(index)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in IMPLICIT_CLOSE_RULES:
            close_index, scope_index = map(self._innermost, IMPLICIT_CLOSE_RULES[tag])
            self._close_from(close_index if close_index > scope_index else 0)
        if (
            tag in BLOCK_TAGS
            and self._places.get("p")
            and self._innermost(("p",)) > self._innermost(IGNORED_TAGS)
        ):
            self._close_from(self._innermost(("p",)))
        if (tag in BLOCK_TAGS or tag in ("br", "hr")) and not self._open[-1].is_unread:
            self._end_block()
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attribute_text.endswith("/")
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        node = self._open[-1].node
        is_ignored = self._open[-1].is_unread or is_hidden or tag in IGNORED_TAGS
        if tag in BLOCK_TAGS and not is_ignored:
            node = self._enter_block(node, tag, attributes)
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(_Element(tag, node, is_ignored))

    def _enter_block(self, parent: Node, tag: str, attributes: dict[str, str]) -> Node:
        """Return the node that holds a new block element's text: either `parent` or a newly created child."""
        # Digits in ids are counters unrelated to layout, so normalize them. A heading's id only repeats its text.
        element_id = (
            "" if tag in HEADING_TAGS else re.sub(r"\d+", "0", attributes.get("id", ""))
        )
        names = DESCRIPTIVE_CLASS_PATTERN.sub(
            "",
            f"{attributes.get('class', '')} {attributes.get('role', '')} {element_id}",
        )
        words = [
            word.lower()
            for word in NAME_WORD_PATTERN.findall(names)
            if not word.isdigit()
        ]
        label = ".".join([tag, *words])
        parent.style.append(label)
        if parent.depth >= MAX_NODE_DEPTH or not (words or tag in CONTAINER_TAGS):
            return parent
        path = f"{parent.trail}{zlib.crc32(label.encode()):08x}/"
        markers = ({tag} & BOILERPLATE_TAGS) | (
            {word.rstrip(string.digits) for word in words} & BOILERPLATE_WORDS
        )
        if parent.article_trail or ARTICLE_WORDS.intersection(words):
            markers.discard("header")
        node = Node(parent, tag, path, parent.children[path], parent.depth + 1)
        node.article_trail = path if tag == "article" else parent.article_trail
        node.is_furniture = bool(markers)
        parent.children[path] += 1
        self.nodes.append(node)
        return node

    def _spare_wrappers(self) -> None:
        """Propagate the boilerplate flag to descendants, except from wrappers of the headline and most of the text."""
        subtree_chars = {node: sum(map(len, node.texts)) for node in self.nodes}
        contains_headline = {
            node: node.has_headline or node.tag == "main" for node in self.nodes
        }
        for node in reversed(self.nodes[1:]):
            subtree_chars[node.parent] += subtree_chars[node]
            contains_headline[node.parent] |= contains_headline[node]
        for node in self.nodes[1:]:
            is_wrapper = (
                contains_headline[node]
                and 2 * subtree_chars[node] > subtree_chars[self.nodes[0]]
            )
            node.is_furniture = node.parent.is_furniture or (
                node.is_furniture and not is_wrapper
            )
