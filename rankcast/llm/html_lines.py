"""Parse HTML into visible lines of text and find the lines that two pages have in common."""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser

import numpy as np

# Zones classify a line based on its markup. FURNITURE means boilerplate.
HIDDEN, FURNITURE, UNMARKED, ARTICLE = range(4)

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " hr html li main ol p pre section summary table td th tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar"
    " social sponsor sponsored".split()
)


def extract_page_lines(html: str) -> list[tuple[str, int]]:
    """Return each visible text block and its zone, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # Browsers treat a marked section as a comment, whereas HTMLParser may reject it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    """HTML parser that tracks open elements roughly like a browser: an end tag also closes unclosed descendants."""

    def __init__(self):
        super().__init__()
        self.lines = []
        self.texts = []
        self.linked_only = True
        self.elements = [("", UNMARKED)]
        self.open_count = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            if (
                tag in _SIBLING_CLOSED_TAGS
                and self.elements[-1][0] in _SIBLING_CLOSED_TAGS
            ):
                self.handle_endtag(self.elements[-1][0])
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self.elements.append((tag, self._zone(tag, dict(attrs))))
            self.open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self.open_count[tag] and closed_tag != tag:
            closed_tag, _ = self.elements.pop()
            self.open_count[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        zone = self.elements[-1][1]
        if zone != HIDDEN:
            self.texts.append((data, zone))
            self.linked_only &= self.open_count["a"] > 0 or data.isspace()

    def end_line(self) -> None:
        """Flush the current line, dropping inline boilerplate. An unmarked link-only line counts as navigation."""
        if self.texts:
            zone = max(zone for _, zone in self.texts)
            if line := " ".join(
                "".join(
                    text for text, text_zone in self.texts if text_zone == zone
                ).split()
            ):
                self.lines.append(
                    (line, FURNITURE if zone == UNMARKED and self.linked_only else zone)
                )
            self.texts, self.linked_only = [], True

    def _zone(self, tag: str, attrs: dict[str, str | None]) -> int:
        parent_zone = self.elements[-1][1]
        style = (attrs.get("style") or "").replace(" ", "")
        if (
            parent_zone == HIDDEN
            or tag in _INVISIBLE_TAGS
            or "hidden" in attrs
            or "display:none" in style
        ):
            return HIDDEN
        if tag in ("html", "body", "main"):
            return max(parent_zone, UNMARKED)
        if attrs and tag != "article":
            attr_values = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            ).lower()
            if not _BOILERPLATE_KEYWORDS.isdisjoint(
                re.findall(r"(?:(?:has|no|with)[-_])?[a-z]+", attr_values)
            ):
                return FURNITURE
        if parent_zone == FURNITURE or (
            tag in _BOILERPLATE_TAGS and (tag, parent_zone) != ("header", ARTICLE)
        ):
            return FURNITURE
        return ARTICLE if tag == "article" else parent_zone


def lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence (LCS) with ``right``."""
    common = set(left) & set(right)
    positions = [position for position, item in enumerate(left) if item in common]
    lcs_indices = _hirschberg_positions(
        [left[position] for position in positions],
        [item for item in right if item in common],
    )
    return [positions[position] for position in lcs_indices]


def _hirschberg_positions(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS positions in ``left`` using Hirschberg's linear-space algorithm."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    split = int(
        np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    suffix_positions = _hirschberg_positions(left[mid:], right[split:])
    return _hirschberg_positions(left[:mid], right[:split]) + [
        mid + position for position in suffix_positions
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    right_items = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.where(right_items == item, lengths[:-1] + 1, lengths[1:])
        )
    return lengths
