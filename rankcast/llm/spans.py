"""Join duplicate spans back to their documents and remove them from the text."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, shiftleft, sort_array

from rankcast.llm.corpus import (
    DOC_KEY_COLUMNS,
    expand_struct,
    left_join_as_struct,
    apply_text_udf,
    materialize,
    utf8,
)

SPAN_SCHEMA = "doc long, variant long, start int, end int"

Span = tuple[int, int]


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[bytes, list[Span]], tuple],
    schema: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each text and its sorted, merged spans, and add the results as ``schema`` columns."""
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(packed_span)).alias("spans")
    )
    joined_df, struct_col = left_join_as_struct(
        docs, materialize(spans_by_doc, "spans")
    )

    def process_batch(
        texts: list[bytes], packed_spans: list[list[int] | None]
    ) -> Iterator[tuple]:
        for text, doc_spans in zip(texts, packed_spans):
            yield remove_fn(
                text, _merge_spans([divmod(span, 2**32) for span in doc_spans or ()])
            )

    return expand_struct(
        joined_df, apply_text_udf(process_batch, schema, utf8(), col(struct_col).spans)
    ).drop(struct_col)


def get_gap_slices(spans: list[Span]) -> list[slice]:
    """Return slices for the gaps before, between and after merged spans."""
    return list(
        map(
            slice,
            [0, *(end for _, end in spans)],
            [*(start for start, _ in spans), None],
        )
    )


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
