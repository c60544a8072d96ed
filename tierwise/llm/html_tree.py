"""Parse real-world HTML into an element tree, inferring the tags that the standard allows authors to omit."""

import html
import re
from collections import defaultdict
from collections.abc import Collection


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, as defined by the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp"
    )
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
VOID_TAGS = tag_set(
    "area base basefont br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)

_IGNORED_TAGS = tag_set("body colgroup head html")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_TABLE_SCOPE_TAGS = tag_set("table template")
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | tag_set("applet caption marquee object")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE_TAGS | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SCOPE_TAGS | tag_set("ruby"))),
    **{
        tag: (tag_set(tag), _SCOPE_TAGS | BLOCK_TAGS)
        for tag in ("a", "button", "optgroup", "option")
    },
}

# Cell or row tag -> (valid parents, parent to insert if none of them is open).
_TABLE_PARENTS = {
    "td": (("tr",), "tr"),
    "th": (("tr",), "tr"),
    "tr": (ROW_GROUP_TAGS, "tbody"),
}

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE | re.ASCII)
    for tag in RAW_TEXT_TAGS
}
_NUMERIC_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def unescape(text: str) -> str:
    """Decode character references. Numbers too long for Python to parse are truncated but remain out of range."""
    return (
        html.unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text
    )


class Element:
    """An HTML element whose children are elements and text nodes. Attributes are parsed lazily."""

    __slots__ = ("tag", "raw_attributes", "children")

    def __init__(self, tag: str, raw_attributes: str = ""):
        self.tag = tag
        self.raw_attributes = raw_attributes
        self.children: list[Element | str] = []

    def attributes(self) -> dict[str, str]:
        """Parse the attributes into a dict, keeping the first occurrence of a duplicate name."""
        matches = reversed(_ATTRIBUTE_RE.findall(self.raw_attributes))
        return {name.lower(): unescape("".join(values)) for name, *values in matches}


class HtmlDocument:
    """A parsed document with its ``root`` element, ``title`` and ``style_sheets`` as (media, CSS) pairs.

    Any string parses without error, and there is no limit on nesting depth.
    """

    def __init__(self, source: str):
        self.root = Element("html")
        self.title = None
        self.style_sheets = []
        self.root.children.append(body := Element("body"))
        self._open = [body]
        self._depths = defaultdict(list)
        source = source.replace("\0", "").removeprefix("\ufeff")
        pos = 0
        while markup := _MARKUP_RE.search(source, pos):
            if markup.start() > pos:
                self._add_text(source[pos : markup.start()])
            (is_end_tag, tag, raw_attributes), pos = markup.groups(), markup.end()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag := tag.lower(), raw_attributes)
                if tag in RAW_TEXT_TAGS and self._open[-1].tag == tag:
                    pos = self._read_raw_text(tag, source, pos)
        self._add_text(source[pos:])

    def _add_text(self, text: str) -> None:
        if text.strip() or self._open[-1].tag not in _TABLE_STRUCTURE_TAGS:
            self._attach(unescape(text))

    def _read_raw_text(self, tag: str, source: str, start: int) -> int:
        end_tag_match = _RAW_TEXT_END_PATTERNS[tag].search(source, start)
        end = end_tag_match.start() if end_tag_match else len(source)
        text = (
            unescape(source[start:end])
            if tag in ("textarea", "title")
            else source[start:end]
        )
        self._attach(text)
        if tag == "style" and not self._depths["template"]:
            self.style_sheets.append(
                (self._open[-1].attributes().get("media", ""), text)
            )
        elif tag == "title" and self.title is None and not self._depths["svg"]:
            self.title = " ".join(text.split())
        return end

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("body", "html"):
            (
                self.root if tag == "html" else self._open[0]
            ).raw_attributes += f" {raw_attributes}"
        if tag in _IGNORED_TAGS or (
            tag in TABLE_PART_TAGS and not self._prepare_table_for(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._pop_to(len(self._open) - 1)
            elif tag == "table":
                self._close(("table",), _SCOPE_TAGS)
        self._push(Element(tag, raw_attributes))
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/")
            and (self._depths["svg"] or self._depths["math"])
        ):
            self._pop_to(len(self._open) - 1)

    def _prepare_table_for(self, tag: str) -> bool:
        """Close or insert table elements until the current one can contain ``tag``. Return False outside a table."""
        parent_tags, implied_parent = _TABLE_PARENTS.get(tag, (("table",), None))
        if depth := self._find(parent_tags, _TABLE_SCOPE_TAGS):
            self._pop_to(depth + 1)
        elif implied_parent and self._prepare_table_for(implied_parent):
            self._push(Element(implied_parent))
        else:
            return False
        return True

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag and len(self._open) > 1:
            self._pop_to(len(self._open) - 1)
        elif tag in TABLE_PART_TAGS or tag in _TABLE_SCOPE_TAGS:
            self._close((tag,), () if tag == "template" else _TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag == "br":
            scope_tags = (
                _IMPLIED_END_TAGS[tag][1] if tag in _IMPLIED_END_TAGS else _SCOPE_TAGS
            )
            if not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope_tags
            ) and tag in ("br", "p"):
                self._attach(Element(tag))
        elif depth := self._find((tag,), _SCOPE_TAGS):
            open_blocks = [
                element
                for element in self._open[depth + 1 :]
                if element.tag in BLOCK_TAGS
            ]
            self._pop_to(depth)
            for element in open_blocks:
                self._reopen(element)

    def _find(self, target_tags: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``target_tags``, or 0 if none is in scope."""
        depth = self._innermost(target_tags)
        return (
            depth
            if depth in (0, len(self._open) - 1) or depth >= self._innermost(scope_tags)
            else 0
        )

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _close(self, target_tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._find(target_tags, scope_tags):
            self._pop_to(depth)
        return depth > 0

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _push(self, element: Element) -> None:
        self._attach(element)
        self._reopen(element)

    def _reopen(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _attach(self, node: Element | str) -> None:
        """Append a node. Table content outside any cell is attached to the table itself and rendered before it."""
        is_misnested = self._open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in TABLE_PART_TAGS
        )
        self._open[self._find(("table",), ()) if is_misnested else -1].children.append(
            node
        )
