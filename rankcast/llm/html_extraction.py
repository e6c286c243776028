"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with adjacent paths usually share a template, so their longest common subsequence of lines is treated as
boilerplate. Markup overrides the diff in the two cases that a diff gets wrong: boilerplate that varies between pages,
such as ads and comments, and a sentence that two articles happen to share.
"""

from functools import partial
from os.path import commonprefix

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    size,
    struct,
    xxhash64,
)

from rankcast.llm.corpus import (
    expand_struct,
    left_join_as_struct,
    apply_text_udf,
    materialize,
    utf8,
)
from rankcast.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    lcs_positions,
    extract_page_lines,
)
from rankcast.operators.ordering import add_row_numbers

_HOST_AND_PATH_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)

# Pages are keyed by the two halves of a hash of host and html. Salting the key prevents skew from duplicates.
_PAGE, _SALTS = ("high", "low"), 4096


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return only ``page_id``, ``url``, ``text``, ``n_lines`` and ``n_shared_lines`` for each input row.

    ``text`` contains the retained blocks of the full ``html``, in page order and separated by a blank line. If
    ``use_markup`` is false, only the diff detects boilerplate, and only invisible content is dropped beforehand.

    Rows with the same html and host are deduplicated to one page at their smallest path, and all receive its text,
    so a page is never diffed against its own duplicates. Null html produces empty text. A page has no shared lines
    if its url has no host, if it is the only page on its host, or if the diff would remove all of its content.
    Ties between neighbours go to the earlier path. Ids may be null or duplicated, and empty input returns no rows.
    """
    schema = (
        "n_lines int, lines array<struct<position int, text string, protected boolean>>"
    )
    candidates = apply_text_udf(
        partial(map, partial(_extract_candidate_lines, use_markup=use_markup)),
        schema,
        utf8("html"),
    )
    parsed = pages.select("page_id", "url", *_page_key(), candidates.alias("found"))
    join_keys = {name: col(name) for name in (*_PAGE, "salt")}
    joined, struct_name = left_join_as_struct(
        parsed, _flag_shared_lines(pages, use_markup), join_keys
    )

    is_shared = col(struct_name).shared
    lines = col("found.lines")
    content_lines = F.filter(
        lines, lambda line: line.protected | ~is_shared[line.position]
    )
    return joined.select(
        "page_id",
        "url",
        array_join(content_lines.text, "\n\n").alias("text"),
        "found.n_lines",
        size(array_remove(is_shared, False)).alias("n_shared_lines"),
    )


def _url_host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 1))


def _page_key() -> list[Column]:
    hash_cols = xxhash64(_url_host(), utf8("html")), xxhash64(utf8("html"), _url_host())
    salt = pmod(F.hash("page_id", "url"), lit(_SALTS))
    return [
        *(hash_col.alias(name) for hash_col, name in zip(hash_cols, _PAGE)),
        salt.alias("salt"),
    ]


def _flag_shared_lines(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Return a shared flag for each line, by page key. Line hashes are shuffled instead of the text.

    Distinct pages are numbered in host and path order and self-joined on adjacent row numbers, so even a very large
    host is distributed across tasks.
    """
    schema = "hashes array<long>, sizes array<int>"
    signatures = apply_text_udf(
        partial(map, partial(_compute_line_signatures, use_markup=use_markup)),
        schema,
        utf8("html"),
    )
    url_cols = nullif(_url_host(), lit("")).alias("host"), regexp_extract(
        "url", _HOST_AND_PATH_PATTERN, 2
    ).alias("path")
    grouped = pages.select(
        *_page_key(), *url_cols, signatures.alias("outline")
    ).groupBy(*_PAGE, "host")
    agg_exprs = (
        F.min("path").alias("path"),
        first("outline").alias("outline"),
        collect_set("salt").alias("salts"),
    )
    numbered = add_row_numbers(
        materialize(grouped.agg(*agg_exprs), "outlines"),
        ["host", "path", *_PAGE],
        "place",
    )

    joined = numbered
    for name, offset in (("before", 1), ("after", -1)):
        neighbour = struct("host", "path", "outline.hashes").alias(name)
        joined = joined.join(
            numbered.select((col("place") + offset).alias("place"), neighbour),
            "place",
            "left",
        )
    neighbours = F.filter(
        array("before", "after"), lambda page: page.host == col("host")
    )
    shared_flags = apply_text_udf(
        partial(map, _shared),
        "shared array<boolean>",
        utf8("path"),
        col("outline"),
        neighbours,
    )
    return materialize(
        expand_struct(joined, shared_flags).select(
            *_PAGE, explode("salts").alias("salt"), "shared"
        ),
        "shared lines",
    )


def _parse_lines(html: bytes, use_markup: bool) -> list[tuple[str, int]]:
    return [
        (text, zone if use_markup else UNMARKED)
        for text, zone in extract_page_lines(html.decode(errors="replace"))
    ]


def _compute_line_signatures(html: bytes, use_markup: bool) -> tuple:
    """Return the hash and length of each line. Boilerplate lines get a length of 0."""
    lines = _parse_lines(html, use_markup)
    hashes = [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text, _ in lines]
    return hashes, [0 if zone == FURNITURE else len(text) for text, zone in lines]


def _extract_candidate_lines(html: bytes, use_markup: bool) -> tuple:
    lines = _parse_lines(html, use_markup)
    return len(lines), [
        (position, text, zone == ARTICLE)
        for position, (text, zone) in enumerate(lines)
        if zone != FURNITURE
    ]


def _shared(path: bytes, outline: dict, neighbours: list[dict]) -> tuple:
    """Flag the lines that a page shares with the neighbour that has the longest common path prefix.

    If that neighbour also contains the page's longest line, it may be the same article. In that case a line is only
    flagged if the other neighbour shares it too.
    """
    hashes, sizes, shared_positions = outline["hashes"], outline["sizes"], set()
    if neighbours and hashes:
        nearest, *others = sorted(
            neighbours,
            key=lambda page: -len(commonprefix([path, page["path"].encode()])),
        )
        shared_positions = set(lcs_positions(hashes, nearest["hashes"]))
        if others and sizes.index(max(sizes)) in shared_positions:
            shared_positions &= set(lcs_positions(hashes, others[0]["hashes"]))
        if sum(sizes[position] for position in shared_positions) == sum(sizes):
            shared_positions = set()
    return ([position in shared_positions for position in range(len(hashes))],)
