"""A lenient HTML tree builder that inserts implied tags and resolves element visibility."""

import dataclasses
import html
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
# Elements whose start tag implicitly closes an open paragraph.
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main nav p pre section summary table
    xmp""".split()
    )
)

_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# Elements whose content is raw text up to the end tag; entities are decoded only in the first two.
_ESCAPABLE_TEXT_TAGS = ("textarea", "title")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in (
        *_ESCAPABLE_TEXT_TAGS,
        *"iframe noembed noframes noscript script style xmp".split(),
    )
}
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
# Scope boundaries: an explicit or implied end tag does not close elements outside these.
_SCOPE_TAGS = ("caption", "object", "table", "td", "template", "th")
# Deeper elements are flattened, as in browsers. Their text is kept, and hidden ones stay hidden.
_MAX_DEPTH = 100

# Matches a tag, comment or declaration. Each may be truncated by the end of the input, so that a
# match never fails after a long scan.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")
_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"(?:[\w-]*+[.#])?[\w-]++")
# Inline styles take precedence over any selector's (id, class, tag) specificity.
_INLINE_SPECIFICITY = (2, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. Sorts in cascade order, with the highest precedence last."""

    important: bool
    specificity: tuple[int, int, int]
    position: int
    name: str
    value: str


# The `hidden` attribute overrides tag selectors, but not class or id selectors.
_HIDDEN_DECLARATION = _Declaration(False, (0, 1, 0), -1, "display", "none")


@dataclasses.dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = dataclasses.field(default_factory=dict)
    children: list["Element | str"] = dataclasses.field(default_factory=list)


@dataclasses.dataclass
class Page:
    """A parsed page. `rules` holds the stylesheet declarations, keyed by selector and property."""

    root: Element = dataclasses.field(default_factory=lambda: Element("body"))
    title: str | None = None
    rules: dict[str, dict[str, _Declaration]] = dataclasses.field(default_factory=dict)

    def style(self, element: Element) -> dict[str, str]:
        """Resolve the element's `display`, `visibility` and `white-space`, omitting unset ones."""
        tag, attributes = element.tag, element.attributes
        if tag in _NON_RENDERED_TAGS or tag == "dialog" and "open" not in attributes:
            return {"display": "none"}
        declarations = [_HIDDEN_DECLARATION] if "hidden" in attributes else []
        if self.rules:
            selectors = [f".{name}" for name in attributes.get("class", "").split()]
            selectors.append(f"#{attributes.get('id', '')}")
            for selector in self.rules.keys() & {
                tag,
                *selectors,
                *(tag + s for s in selectors),
            }:
                declarations += self.rules[selector].values()
        if "style" in attributes:
            declarations += _parse_declarations(
                attributes["style"], itertools.count()
            ).values()
        return {decl.name: decl.value for decl in sorted(declarations)}


def parse_page(markup: str) -> Page:
    """Parse any string into an element tree in linear time."""
    markup = markup.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    markup = markup.replace("\0", "")
    builder = _TreeBuilder()
    pos = 0
    while match := _MARKUP_PATTERN.search(markup, pos):
        builder.add_text(_unescape_entities(markup[pos : match.start()]))
        (closing, tag, attributes), pos = match.groups(), match.end()
        if tag and closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), attributes)
            if tag in _RAW_TEXT_END_PATTERNS and builder.is_open(tag):
                end = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos).start()
                builder.add_raw_text(tag, markup[pos:end])
                pos = end
    builder.add_text(_unescape_entities(markup[pos:]))
    return builder.page


class _TreeBuilder:
    def __init__(self):
        self.page = Page()
        self._open = [self.page.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._ended_early: set[int] = set()
        self._rule_positions = itertools.count()

    def is_open(self, tag: str) -> bool:
        return self._open[-1].tag == tag

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def add_raw_text(self, tag: str, text: str) -> None:
        text = _unescape_entities(text) if tag in _ESCAPABLE_TEXT_TAGS else text
        if tag == "title" and self.page.title is None and not self._depths["svg"]:
            self.page.title = " ".join(text.split())
        elif tag == "style" and self._open[-1].attributes.get("media") != "print":
            for selector, decl in _parse_simple_rules(text, self._rule_positions):
                rule = self.page.rules.setdefault(selector, {})
                rule[decl.name] = max(decl, rule.get(decl.name, decl))
        self.add_text(text)

    def start(self, tag: str, attributes: str) -> None:
        # Head content is already non-rendered, so these three tags need no elements.
        if tag in ("html", "head", "body"):
            return
        if tag in _TABLE_PARTS:
            if not self._depths["table"]:
                return
            self._prepare_table_part(tag)
        else:
            self._end_implied(tag)
        pairs = reversed(_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ()
        self._push(
            Element(
                tag,
                {
                    name.lower(): _unescape_entities("".join(rest))
                    for name, *rest in pairs
                },
            )
        )
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self._deepest(("math", "svg"))
        ):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == self._open[-1].tag and len(self._open) > 1:
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self.start(tag, "")
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), ("table", "template"))
        elif tag in BLOCKS:
            scope_tags = (*_SCOPE_TAGS, *LISTS) if tag == "li" else _SCOPE_TAGS
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), scope_tags)
                and tag == "p"
            ):
                self._open[-1].children.append(Element(tag))
        elif (depth := self._deepest((tag,))) > self._block_depths[-1]:
            self._close_from(depth)
        elif tag in _FORMATTING_TAGS and depth > self._deepest(_SCOPE_TAGS):
            self._ended_early.add(depth)

    def _end_implied(self, tag: str) -> None:
        if tag == "li":
            self._close((tag,), (*_SCOPE_TAGS, *LISTS))
        elif tag in ("dd", "dt"):
            self._close(("dd", "dt"), (*_SCOPE_TAGS, "dl"))
        elif tag in ("option", "optgroup"):
            self._close((tag,), ("select",))
            self._close(("option",), ("select",))
        elif tag in ("rp", "rt"):
            self._close(("rp", "rt"), ("ruby",))
        elif tag in ("a", "button") and self._depths[tag]:
            self.end(tag)
        if tag in BLOCKS and self._depths["p"]:
            self._close(("p",), (*_SCOPE_TAGS, "button"))
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)

    def _prepare_table_part(self, tag: str) -> None:
        """Pop the stack to the tag's parent in the innermost table, inserting missing parents."""
        parents = ["table"]
        if tag == "tr" or tag in CELLS:
            parents += ROW_GROUPS if tag == "tr" else (*ROW_GROUPS, "tr")
        self._close_from(self._deepest(parents) + 1)
        if len(parents) > 1 and self._open[-1].tag == "table":
            self._push(Element("tbody"))
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push(Element("tr"))

    def _push(self, element: Element) -> None:
        depth = len(self._open)
        siblings = self._open[-1].children
        if depth < _MAX_DEPTH:
            siblings.append(element)
        elif self.page.style(element).get("display") != "none":
            element.children = siblings
            self._break_line_for(element)
        self._open.append(element)
        self._depths[element.tag].append(depth)
        if element.tag in BLOCKS or element.tag in _SCOPE_TAGS:
            self._block_depths.append(depth)

    def _deepest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost match for `tags`, unless a `scope_tags` element is open inside it."""
        depth = self._deepest(tags)
        if in_scope := depth > 0 and depth >= self._deepest(scope_tags):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while (top := len(self._open) - 1) >= depth or top in self._ended_early:
            element = self._open.pop()
            self._depths[element.tag].pop()
            self._ended_early.discard(top)
            if self._block_depths[-1] == top:
                self._block_depths.pop()
            if top >= _MAX_DEPTH:
                self._break_line_for(element)

    @staticmethod
    def _break_line_for(flattened: Element) -> None:
        if (
            flattened.tag in BLOCKS
            or flattened.tag in _TABLE_PARTS
            or flattened.tag == "br"
        ):
            flattened.children.append(Element("div"))


def _unescape_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric ones to avoid Python's integer digit limit."""
    if "&#" in text:
        text = _OVERLONG_ENTITY_PATTERN.sub(r"&#0\1", text)
    return html.unescape(text)


def _parse_declarations(text: str, positions: Iterator[int]) -> dict[str, _Declaration]:
    """Return the highest-precedence declaration for each property, with inline specificity."""
    declarations = (
        _Declaration(bool(important), _INLINE_SPECIFICITY, next(positions), name, value)
        for name, value, important in _DECLARATION_PATTERN.findall(text.lower())
    )
    return {decl.name: decl for decl in sorted(declarations)}


def _parse_simple_rules(
    css: str, positions: Iterator[int]
) -> Iterator[tuple[str, _Declaration]]:
    """Yield top-level declarations for simple selectors such as `p`, `.ad`, `#top` and `p.ad`."""
    depth, selectors = 0, ""
    tokens = re.split(r"([{}])", re.sub(r"/\*.*?(?:\*/|\Z)", "", css, flags=re.DOTALL))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            depth = depth + 1
            selectors = text.rpartition(";")[2]
            continue
        if depth == 1 and (
            declarations := _parse_declarations(text, positions).values()
        ):
            for name in filter(
                _SIMPLE_SELECTOR_PATTERN.fullmatch, map(str.strip, selectors.split(","))
            ):
                specificity = "#" in name, "." in name, name[0] not in "#."
                yield from (
                    (name, decl._replace(specificity=specificity))
                    for decl in declarations
                )
        depth = max(depth - 1, 0)
