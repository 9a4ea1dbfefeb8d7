"""Find and redact text spans, given as ``kind``, ``start`` and exclusive ``end`` in code points."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from domigrid.llm.arrays import chunk_texts
from domigrid.llm.crf import Example, Tagger

# Limits on the labelled rows and total characters used to fit a tagger.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_CHARACTERS = 20_000_000

Span = tuple[str, int, int]
Matcher = Callable[[str], list[Span]]

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "tagged": pa.bool_(),
        }
    )
)


def _drop_covered_spans(tagged: list[Span], matched: list[Span]) -> list[Span]:
    """Drop tagged spans that are fully contained in a single pattern match."""
    if not tagged or not matched:
        return tagged
    starts, ends = zip(*sorted(span[1:] for span in matched))
    max_ends = [0, *accumulate(ends, max)]
    return [
        span for span in tagged if max_ends[bisect_left(starts, span[1] + 1)] < span[2]
    ]


def _scan_texts(
    texts: pa.Array, matcher: Matcher, tagger: Tagger
) -> Iterator[tuple[list, list]]:
    """Yield chunks of texts, with each text's spans as ``(kind, start, end, tagged)``."""
    for rows in chunk_texts(texts.fill_null("")):
        chunk, chunk_spans = texts[rows].to_pylist(), []
        filled = [text or "" for text in chunk]
        for matched, tagged in zip(map(matcher, filled), tagger.spans(filled)):
            extra_spans = [
                (*span, True) for span in _drop_covered_spans(tagged, matched)
            ]
            chunk_spans.append([(*span, False) for span in matched] + extra_spans)
        yield chunk, chunk_spans


def find_spans(text: Column | str, matcher: Matcher, tagger: Tagger) -> Column:
    """Return all spans from ``matcher``, plus those the tagger adds, flagged as ``tagged``."""

    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for _, chunk_spans in _scan_texts(texts, matcher, tagger)
                for spans in chunk_spans
            ],
            _SPANS_TYPE,
        )

    return F.arrow_udf(find, from_arrow_type(_SPANS_TYPE))(text)


def _mask_spans(text: str | None, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text


def redact_spans(text: Column | str, matcher: Matcher, tagger: Tagger) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, merging overlaps."""

    def mask(texts: pa.Array) -> pa.Array:
        chunks = (
            list(map(_mask_spans, *chunk))
            for chunk in _scan_texts(texts, matcher, tagger)
        )
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return F.arrow_udf(mask, "string")(text)


def sample_examples(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Example]:
    """Collect a bounded, deterministic training sample of untruncated ``text`` and ``spans``."""
    hashed_df = labelled_df.where("text IS NOT NULL").select(
        "text", "spans", F.xxhash64("text").alias("lot")
    )
    cumulative_length = (
        "sum(length(text)) OVER (ORDER BY lot ROWS UNBOUNDED PRECEDING) AS so_far"
    )
    sample = (
        hashed_df.orderBy("lot").limit(max_examples).selectExpr("*", cumulative_length)
    )
    return [
        Example(
            row.text, [(span.kind, span.start, span.end) for span in row.spans or ()]
        )
        for row in sample.where(f"so_far <= {MAX_EXAMPLE_CHARACTERS}").collect()
    ]
