"""Split possibly malformed HTML into text blocks and classify each block by its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block marks. LINKS is unmarked text that is mostly link text, and FURNITURE is boilerplate.
UNMARKED, MAIN, ARTICLE, LINKS, FURNITURE = range(5)

# Block tags end a block, container tags group blocks, void tags have no end tag, boilerplate tags
# are never main text, and implicitly closed tags are closed by the next tag of their kind.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sidebar social
    sponsor sponsored subscribe""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
_HUGE_REFERENCE = re.compile("&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class BlockMetadata(NamedTuple):
    """A block's classification and position in the page structure.

    ``container`` is the ID of the element that groups the block with its neighbours. ``run_end``
    is the exclusive block index at which the last container of the same kind ends.
    """

    mark: int
    is_title: bool
    container: int
    run_end: int


def split_blocks(html: str) -> tuple[list[str], list[BlockMetadata]]:
    """Parse HTML into two lines per block (preceding tags, then text) and per-block metadata.

    A final block with no text holds the closing tags.
    """
    parser, parts = _PageParser(), _MARKUP.split(html)
    parser.add_text(parts[0])
    for tag, raw_attrs, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag:
            parser.add_tag(tag.lower(), raw_attrs)
        if text:
            parser.add_text(text)
    return parser.finish()


class _Container(NamedTuple):
    """Containers share a ``kind`` if they and their ancestors have the same tags and classes."""

    number: int = 0
    kind: int = 0
    parent: "_Container | None" = None


class _Element(NamedTuple):
    name: str
    mark: int
    container: _Container


class _PageParser:
    def __init__(self):
        self._lines = []
        self._blocks = []
        self._tags = []
        self._texts = []
        self._linked = 0
        self._open = [_Element("", UNMARKED, _Container())]
        self._open_names = Counter()
        self._holder = self._open[0]
        self._containers = 0
        self._kinds = {}
        self._run_ends = {}

    def add_text(self, text: str) -> None:
        if self._open[-1].mark == self._holder.mark:
            self._texts.append(unescape(_HUGE_REFERENCE.sub("\ufffd", text)))
            if self._open_names["a"]:
                self._linked += len(self._texts[-1].strip())

    def add_tag(self, tag: str, raw_attrs: str) -> None:
        name = tag.removeprefix("/")
        if is_block := name in _BLOCK_TAGS:
            self._end_block()
            self._tags.append(f"<{tag}")
        elif name == "br":
            self.add_text(" ")
        if name != tag:
            self._close(name)
        else:
            if is_block or name == "a":
                self._close("p" if is_block else "a")
            if (
                name in _IMPLICITLY_CLOSED_TAGS
                and self._open[-1].name in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(self._open[-1].name)
            if name not in _VOID_TAGS and (
                is_block or name == "a" or not raw_attrs.endswith("/")
            ):
                self._start(name, raw_attrs)
        if is_block:
            self._holder = self._open[-1]

    def finish(self) -> tuple[list[str], list[BlockMetadata]]:
        self._end_block()
        self._blocks.append((FURNITURE, False, _Container()))
        metadata = [
            BlockMetadata(
                mark,
                is_title,
                container.number,
                self._run_ends.get(container.kind, len(self._blocks)),
            )
            for mark, is_title, container in self._blocks
        ]
        return [*self._lines, " ".join(self._tags), ""], metadata

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            name, mark, container = self._holder
            # Inside an article's <header>, only headings count as article text.
            if self._open_names["header"] and name not in _HEADING_TAGS:
                mark = FURNITURE
            elif mark <= MAIN and 3 * self._linked > 2 * len(text) and name != "h1":
                mark = LINKS
            parent = container.parent if name in _CONTAINER_TAGS else container
            self._blocks.append((mark, name == "h1", parent))
            self._lines += " ".join(self._tags), text
            self._tags = []
        self._texts, self._linked = [], 0

    def _start(self, name: str, raw_attrs: str) -> None:
        attrs = {
            key: a or b or c for key, a, b, c in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        container = self._open[-1].container
        if name in _CONTAINER_TAGS:
            kind_key = container.kind, name, attrs.get("class")
            kind = self._kinds.setdefault(kind_key, len(self._kinds) + 1)
            self._run_ends.pop(kind, None)
            self._containers += 1
            container = _Container(self._containers, kind, container)
        self._open.append(_Element(name, self._mark_inside(name, attrs), container))
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        closed = None if self._open_names[name] else name
        while closed != name:
            closed, _, container = self._open.pop()
            self._open_names[closed] -= 1
            if closed in _CONTAINER_TAGS:
                self._run_ends[container.kind] = len(self._blocks)

    def _mark_inside(self, name: str, attrs: dict[str, str]) -> int:
        parent_mark = self._open[-1].mark
        if (
            name in _BLOCK_TAGS
            and "main" in (name, attrs.get("role"))
            and parent_mark != ARTICLE
        ):
            return MAIN
        if (
            parent_mark == FURNITURE
            or name in _BOILERPLATE_TAGS
            or self._is_furniture(name, attrs)
        ):
            return FURNITURE
        return ARTICLE if name == "article" else parent_mark

    def _is_furniture(self, name: str, attrs: dict[str, str]) -> bool:
        words = [name]
        if attrs:
            if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
                return True
            in_code = self._open_names["pre"] or self._open_names["code"]
            if not (in_code or name in _HEADING_TAGS or name in ("html", "body")):
                attr_values = " ".join(
                    attrs.get(key, "") for key in ("class", "id", "role")
                )
                words += re.findall("[a-z]+", _STATE_CLASS.sub("", attr_values))
        is_page_header = "header" in words and self._open[-1].mark == UNMARKED
        return is_page_header or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
