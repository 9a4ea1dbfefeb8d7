"""Mix sources according to target weights that change over the course of training.

A source's weight is a piecewise linear function of training time, which runs from 0 to 1. Its
integral is the source's cumulative word budget. The source's documents are concatenated in a
deterministic pseudo-random order, repeated every epoch, and each is scheduled at the time when the
budget reaches its midpoint. Sorting by that time gives the training order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import columns, double, named
from domigrid.llm.tables import unwrap_rows, wrap_rows
from domigrid.operators.ordering import with_row_number
from domigrid.runtime import checkpoint, partition_count

MAX_EPOCHS = 3
WORD_PATTERN = r"[^\\x20\\x09-\\x0D]+"

# Split each source into this many hash ranges per partition so that no source becomes a hot key.
_RANGES_PER_PARTITION = 4


def word_count(text_expr: str) -> str:
    """Return a SQL expression counting words separated by ASCII whitespace (0 for null)."""
    return f"bigint(coalesce(regexp_count({text_expr}, '{WORD_PATTERN}'), 0))"


def build_rotating_schedules(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Build linear schedules, assigning mean ``weights`` to sources round-robin.

    Sources are sorted by code point, nulls last. Every schedule starts at twice the lowest weight.
    """
    sources = with_row_number(
        docs.select("source").distinct(), ["source IS NULL", "source"]
    )
    mean_weight = f"array({', '.join(map(double, weights))})[int((position - 1) % {len(weights)})]"
    start_weight = double(2 * min(weights))
    return sources.selectExpr(
        "source",
        f"array({start_weight}, 2 * {mean_weight} - {start_weight}) AS weights",
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute ``knots``, cumulative ``areas`` at each knot and mean ``weight`` per ``key``."""
    next_area = "element_at(sums, -1) + (knots[n - 1] + knots[n]) / 2"
    areas = f"""aggregate(sequence(1, size(knots) - 1), array(0D),
        (sums, n) -> sums || array({next_area}))"""
    is_valid = "size(weights) > 0 AND forall(weights, w -> coalesce(w >= 0 AND w < 1E300, false))"
    knots = f"""CASE WHEN NOT coalesce({is_valid}, false)
        THEN raise_error('A schedule needs finite weights that are not negative')
        WHEN size(weights) = 1 THEN weights || weights ELSE weights END"""
    weights = F.max(F.col("weights").cast("array<double>")).alias("weights")
    deduplicated = schedules.groupBy(F.struct("source").alias("key")).agg(weights)
    return (
        deduplicated.selectExpr("key", f"{knots} AS knots")
        .selectExpr("*", f"{areas} AS areas")
        .selectExpr("*", "element_at(areas, -1) / (size(knots) - 1) AS weight")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing excess from capped sources."""
    cap = f"{double(max_epochs)} * source_size"
    scale = 0.0
    prev_n_capped = -1
    while True:
        is_capped = f"weight * {double(scale)} > {cap}"
        totals = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum({double(share)} * source_size - IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        )
        n_capped, remaining_words, remaining_weight = totals.first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.selectExpr(
                "*", f"least(weight * {double(scale)}, {cap}) AS target"
            )
        prev_n_capped = n_capped
        scale = max(scale, remaining_words / remaining_weight)


def _allocate_quotas(
    docs: DataFrame,
    schedules: DataFrame,
    size: str | None,
    share: float,
    max_epochs: float,
) -> DataFrame:
    """Wrap each row and add its source's statistics, ``quota`` and its word offset ``before``."""
    if share < 0 or max_epochs <= 0:
        raise ValueError("share may not be negative, and max_epochs must be above 0")
    n_bits = (_RANGES_PER_PARTITION * partition_count(docs.sparkSession)).bit_length()
    size_expr = f"bigint(coalesce(row.`{size}`, 0))" if size else word_count("row.text")
    sort_key = "xxhash64(row.doc_id)" if size else "xxhash64(row.doc_id, row.text)"
    rows = wrap_rows(docs).selectExpr(
        "row", "struct(row.source) AS key", f"{size_expr} AS size", f"{sort_key} AS lot"
    )
    rows = rows.selectExpr("*", f"shiftright(lot, {64 - n_bits}) AS part")
    ranges = checkpoint(rows.groupBy("key", "part").agg(*named(words="sum(size)")))

    sources = ranges.groupBy("key").agg(*named(source_size="sum(words)"))
    sources = checkpoint(
        sources.join(_integrate_schedules(schedules), "key", "left").fillna(
            0, ["weight"]
        )
    )
    exclusive_cumsum = "sum({0}) OVER (PARTITION BY {1} ORDER BY {2} ROWS UNBOUNDED PRECEDING) - {0}".format
    ranges = ranges.join(_with_targets(sources, share, max_epochs), "key").selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"{exclusive_cumsum('words', 'key', 'part')} AS earlier",
    )
    offset_in_range = exclusive_cumsum("size", "key, part", "lot, row.doc_id, size")
    joined = rows.join(ranges.hint("shuffle_hash"), ["key", "part"])
    return joined.selectExpr("*", f"earlier + {offset_in_range} AS before")


def _with_occurrences(docs_with_quotas: DataFrame, whole_documents: bool) -> DataFrame:
    """Add a ``uses`` array with the ``epoch``, ``words`` and ``position`` of each occurrence."""
    start = "(epoch * source_size + before)"
    if whole_documents:
        is_selected = f"2 * {start} + size <= 2 * quota AND {start} < quota"
        n_words = "size"
    else:
        is_selected = f"{start} < quota"
        n_words = f"least(size, quota - {start})"
    epochs = "sequence(0, int(coalesce(try_divide(quota, source_size), 0)))"
    area = f"({start} + {n_words} / 2) / quota * element_at(areas, -1)"
    occurrences = f"""transform(filter({epochs}, epoch -> {is_selected}),
        epoch -> struct(epoch AS epoch, {n_words} AS words, {area} AS area))"""
    segment_idx = "least(size(filter(areas, a -> a <= use.area)), size(knots) - 1) - 1"
    with_segments = (
        f"transform({occurrences}, use -> struct(use AS use, {segment_idx} AS n))"
    )

    # Solve knot * t + slope * t * t / 2 = remaining_area in a form that also holds for zero slope.
    remaining_area = "(at.use.area - areas[at.n])"
    knot = "knots[at.n]"
    slope = "(knots[at.n + 1] - knots[at.n])"
    sqrt_discriminant = (
        f"sqrt(greatest({knot} * {knot} + 2 * {slope} * {remaining_area}, 0))"
    )
    position = f"(at.n + coalesce(try_divide(2 * {remaining_area}, {knot} + {sqrt_discriminant}), 0)) / (size(knots) - 1)"
    occurrence = (
        f"struct(at.use.epoch AS epoch, at.use.words AS words, {position} AS position)"
    )
    return docs_with_quotas.withColumns(
        columns(uses=f"transform({with_segments}, at -> {occurrence})")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    size: str | None = None,
    whole_documents: bool = True,
) -> DataFrame:
    """Resample documents (``doc_id``, ``source``, ``text``) and sort them into training order.

    ``schedules`` gives each ``source`` its ``weights`` at evenly spaced times. The budget is
    ``share`` times the total word count, allocated by mean weight. Each source's target is capped
    at ``max_epochs`` times its size, and the excess is redistributed. Sizes are word counts unless
    ``size`` names a column. With ``whole_documents``, a source misses its target by at most half a
    document; otherwise its last document is counted partially and the target is met to the word.

    Returns one row per occurrence, sorted by ``position`` (training time from 0 to 1), with its
    ``epoch``, the ``words`` it contributes, ``size``, ``source_size`` and ``target``. ``taken`` is
    the sum of ``words`` over all of the document's occurrences. Unused documents come last, with a
    null position.

    Null text has size 0, and a null source is treated as a regular source. Sources with no words or
    no schedule are unused. Duplicate rows and rows with null or duplicate ids are all counted. The
    result is deterministic regardless of partitioning. Empty input gives an empty result.
    """
    planned = _with_occurrences(
        _allocate_quotas(docs, schedules, size, share, max_epochs), whole_documents
    )
    taken_expr = "aggregate(uses, 0L, (total, use) -> total + use.words) AS taken"
    stat_cols = ["size", "source_size", "target"]
    exploded = planned.selectExpr(
        "row", "lot", *stat_cols, taken_expr, "inline_outer(uses)"
    )
    ordered = exploded.orderBy(F.asc_nulls_last("position"), "lot")
    added_cols = [*stat_cols, "taken", "epoch", "words", "position"]
    return unwrap_rows(ordered, **{name: name for name in added_cols})
