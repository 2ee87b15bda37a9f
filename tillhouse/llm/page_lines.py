"""Parse a web page into lines of text using the standard library's event-based HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements contain body text; grouping elements only provide structure.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote li dt dd figcaption caption summary address".split()
)
GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr figure details hgroup header hr".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div td th form fieldset center".split()
)
_BLOCK_TAGS = PROSE_TAGS | GROUPING_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video button select textarea".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    footer foot contentinfo copyright legal sidebar side aside complementary widget related recommended
    teaser share sharing social notice alert cookie cookies consent gdpr popup modal dialog newsletter
    subscribe signup login search ad ads advert adverts advertisement advertising banner promo sponsor
    sponsored comment comments reply replies respond discussion
    """.split())
# The same keywords with an optional prefix or suffix, as in `topnav` or `adbox`.
_BOILERPLATE_NAME = re.compile(
    f"(?:top|bottom|left|right|side|main|sub|site|page|user|reader)?(?:{'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:area|bar|block|box|container|dialog|form|links|list|section|slot|unit|wrap|wrapper)?"
)
# Subheadings that start a boilerplate section.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader|user)s?'? )?(?:comments?|replies)(?: \(\d+\))?|\d+ responses?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like|advertisement|sponsored(?: content| links)?",
    re.IGNORECASE,
)
# Modifier classes describe the surrounding layout or the topic, not the element, e.g. `has-sidebar`.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Box:
    """A block element and the range of lines it contains."""

    tag: str
    classes: str = ""
    parent: "Box | None" = None
    first: int = 0
    end: int = 0
    chars: int = 0
    article: "Box | None" = None
    in_main: bool = False
    header: "Box | None" = None
    is_furniture: bool = False
    is_suspect: bool = False
    has_landmark: bool = False


@dataclass
class Line:
    """The text between two block tags or line breaks, with the number of tags in its markup.

    `lead_chars` is the length of the first text fragment if it is inside an inline element, otherwise 0.
    """

    text: str
    link_chars: int
    tags: int
    lead_chars: int
    box: Box


def page_lines(html: str) -> list[Line]:
    """Return the visible lines of a page, tolerating malformed HTML.

    A box is flagged as boilerplate (`is_furniture`) if it or an ancestor is a menu, footer, sidebar,
    form or similar, based on its tag, role or name, or on a preceding subheading such as "Comments".
    The form, name and subheading rules do not apply to a box that contains the page's main heading
    or main element along with most of its text.
    """
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    root = parser.boxes[0]
    _flag_boilerplate_sections(parser.boxes, parser.lines)
    for box in parser.boxes[1:]:
        wraps_content = box.has_landmark and box.chars * 2 > root.chars
        box.is_furniture |= box.parent.is_furniture or (
            box.is_suspect and not wraps_content
        )
    return parser.lines


def _flag_boilerplate_sections(boxes: list[Box], lines: list[Line]) -> None:
    """Flag each boilerplate subheading and its siblings, up to the next heading of equal or higher rank."""
    heading_by_parent: dict[Box, str] = {}
    for box in boxes:
        if box.tag in HEADING_TAGS and box.tag <= heading_by_parent.get(
            box.parent, "h6"
        ):
            heading_by_parent.pop(box.parent, None)
            is_subheading = box.tag != "h1" and box.end - box.first == 1
            if is_subheading and _BOILERPLATE_HEADING.fullmatch(
                lines[box.first].text.rstrip(":")
            ):
                heading_by_parent[box.parent] = box.tag
        elif box.has_landmark:
            heading_by_parent.pop(box.parent, None)
        box.is_suspect |= box.parent in heading_by_parent


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.boxes = [Box("page")]
        self._box = self.boxes[0]
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter = Counter()
        self._parts: list[str] = []
        self._unseen = self._tags = self._link_chars = self._lead_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        if (tag in _BLOCK_TAGS or tag == "br") and not self._unseen:
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        tokens = _tokenize_attributes(attributes)
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            self._open_box(tag, attributes, tokens)
        elif (
            _has_boilerplate_name(tokens)
            and not self._open_tags["code"] + self._open_tags["pre"]
        ):
            is_hidden = True
        self._open.append((tag, is_hidden))
        self._open_tags[tag] += 1
        self._unseen += is_hidden

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if not self._open_tags[tag]:
            return
        # A misnested inline end tag does not close the blocks that were opened inside its element.
        if (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or tag == "a"
            or self._open[-1][0] not in _BLOCK_TAGS
        ):
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unseen or (not self._parts and data.isspace()):
            return
        if not self._parts:
            self._lead_chars = (
                len(data) if self._open and self._open[-1][0] not in _BLOCK_TAGS else 0
            )
        self._parts.append(data)
        if self._open_tags["a"]:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_last()
        self._end_line()
        self._box.end = len(self.lines)

    def _open_box(self, tag: str, attributes: dict[str, str], tokens: set[str]) -> None:
        parent = self._box
        is_page = tag in ("html", "body")
        is_main = tag == "main" or attributes.get("role") == "main"
        box = Box(tag, attributes.get("class", ""), parent, len(self.lines))
        box.article = parent.article or (box if tag == "article" else None)
        box.in_main = parent.in_main or is_main
        box.header = parent.header or (
            box if not is_page and "header" in {tag, *tokens} else None
        )
        # Treat a nested article as a user comment on the outer article.
        box.is_suspect = tag == "form" or (tag == "article" and box.article is not box)
        box.is_suspect |= not (
            is_page or is_main or tag in HEADING_TAGS
        ) and _has_boilerplate_name(tokens)
        box.is_furniture, box.has_landmark = (
            tag in _BOILERPLATE_TAGS,
            is_main or tag == "h1",
        )
        self.boxes.append(box)
        self._box = box

    def _close_implied(self, tag: str) -> None:
        """Close any paragraph, list item, cell or row that the new block tag implicitly ends."""
        while self._box.tag == "p" or self._box.tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self._open[-1][0] in _IGNORED_TAGS:
                return
            self._close_last()

    def _close_last(self) -> str:
        tag, is_hidden = self._open.pop()
        self._open_tags[tag] -= 1
        self._unseen -= is_hidden
        if tag in _BLOCK_TAGS:
            if not self._unseen:
                self._end_line()
            box, self._box = self._box, self._box.parent
            box.end = len(self.lines)
            self._box.chars += box.chars
            self._box.has_landmark |= box.has_landmark
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._tags,
                    self._lead_chars,
                    self._box,
                )
            )
            self._box.chars += len(text)
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _has_boilerplate_name(tokens: set[str]) -> bool:
    return any(map(_BOILERPLATE_NAME.fullmatch, tokens))


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    return (
        {token.lower() for token in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))}
        if names
        else set()
    )
