"""CSV I/O with doubled-quote escaping. An empty field is null and ``""`` is an empty string."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import named, text
from domigrid.operators.ordering import with_exclusive_prefix_sum
from domigrid.operators.skew import lookup_join
from domigrid.runtime import checkpoint
from domigrid.sources.store import StoredTable

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Regex for valid values of each numeric type, excluding optional surrounding spaces.
NUMBER_FORMATS = {
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}

# Spark reads quoted empty strings as null unless nullValue is set, so use two noncharacters.
_SENTINEL_TEXT = "﷐﷑"

_OPENS_FIELD = r'(\A|,)"(?:[^"]++|"")*+\z'
_CLOSES_FIELD = r'\A(?:[^"]++|"")*+"(,|\r?\z)'
_LINES_PER_BLOCK = 64
# Lines are paired within sections; one summary row per section links the sections of a file.
_LINES_PER_SECTION = 2**14
_BY_SECTION = "PARTITION BY file ORDER BY section"


def write_ordered_csv(df: DataFrame, target: StoredTable, order_by: str) -> str:
    """Publish CSV part files, globally sorted in file name order, and return their folder."""
    return target.publish(df.orderBy(order_by).write.format("csv").options(**DIALECT))


def read_strict_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, applying the schema by position and failing on malformed records."""
    reader = spark.read.schema(schema).options(**DIALECT)
    return reader.csv(path, multiLine=True, nullValue=_SENTINEL_TEXT, mode="FAILFAST")


def number_rows(
    scan: DataFrame, output_col: str, within_file: str | None = None
) -> DataFrame:
    """Add 1-based row numbers to a file scan in source order, with files naturally sorted by name.

    ``within_file`` names an optional second row number column that restarts in each file.
    """
    split_expr = "struct(_metadata.file_path AS path, _metadata.file_block_start AS start) AS _piece"
    tagged = checkpoint(
        scan.selectExpr("*", split_expr, "monotonically_increasing_id() AS _read")
    )
    splits = tagged.groupBy("_piece").agg(*named(_first="min(_read)", _size="count(*)"))
    splits = with_exclusive_prefix_sum(
        splits, [text.natural_sort_key("_piece.path"), "_piece"], "_size", "_before"
    )
    splits = splits.selectExpr(
        "*", "min(_before) OVER (PARTITION BY _piece.path) AS _elsewhere"
    )
    row_number = "_before + _read - _first + 1"
    per_file_exprs = (
        [f"{row_number} - _elsewhere AS {within_file}"] if within_file else []
    )
    joined = lookup_join(tagged, splits, ["_piece"], "inner", ["_read"])
    return joined.selectExpr(
        f"{row_number} AS {output_col}", *scan.columns, *per_file_exprs
    )


def _count_unquoted_commas(text: str) -> str:
    """Return SQL that counts unquoted commas, assuming the text starts outside quotes."""
    return f"""regexp_count(regexp_replace({text}, '"[^"]*+"?', ''), ',')"""


def _candidate_spans(lines: DataFrame, n_fields: int) -> DataFrame:
    """Find line spans that may be multiline records.

    A span runs from a line that opens a quoted field to the next line with an odd quote count,
    provided that line closes the field.
    """
    unbalanced_lines = lines.filter("""regexp_count(value, '"') % 2 = 1""").select(
        "file",
        "line_id",
        *named(
            section=f"line_id DIV {_LINES_PER_SECTION}",
            opens=f"IF(value RLIKE r'{_OPENS_FIELD}', {_count_unquoted_commas('value')}, NULL)",
            closes=f"""IF(value RLIKE r'{_CLOSES_FIELD}', {_count_unquoted_commas("'\"' || value")}, NULL)""",
        ),
    )
    unbalanced_lines = checkpoint(unbalanced_lines)
    span_end = "struct(line_id, closes)"
    section_heads = unbalanced_lines.groupBy("file", "section").agg(
        *named(head=f"min({span_end})")
    )
    next_heads = section_heads.selectExpr(
        "file", "section", f"lead(head) OVER ({_BY_SECTION}) AS beyond"
    )
    next_in_section = (
        f"lead({span_end}) OVER (PARTITION BY file, section ORDER BY line_id)"
    )
    spans = (
        lookup_join(
            unbalanced_lines, next_heads, ["file", "section"], "inner", ["line_id"]
        )
        .selectExpr(
            "line_id AS first",
            "opens",
            f"coalesce({next_in_section}, beyond) AS closing",
        )
        .selectExpr(
            "first", "closing.line_id AS last", "opens + closing.closes AS n_commas"
        )
    )
    blocks = f"explode(sequence(first DIV {_LINES_PER_BLOCK}, last DIV {_LINES_PER_BLOCK})) AS block"
    return spans.filter(f"n_commas < {n_fields}").selectExpr("first", "last", blocks)


def _chain_ranks(spans: DataFrame) -> DataFrame:
    """Compute each span's 0-based ``rank`` within its chain of spans sharing a boundary line."""
    section_window = "OVER (PARTITION BY file, section ORDER BY first)"
    chained = spans.selectExpr(
        "*", f"first DIV {_LINES_PER_SECTION} AS section"
    ).selectExpr(
        "*",
        f"row_number() {section_window} AS nth",
        f"lag(last) {section_window} <> first AS breaks",
    )
    # ``start`` is null in a section's first chain, which may have begun in an earlier section.
    chained = checkpoint(
        chained.selectExpr("*", f"max(IF(breaks, nth, NULL)) {section_window} AS start")
    )
    aggregates = named(
        n="count(*)", first="min(first)", last="max(last)", start="max(start)"
    )
    sections = (
        chained.groupBy("file", "section")
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"sum(n) OVER ({_BY_SECTION}) - n AS before",
            f"lag(last) OVER ({_BY_SECTION}) <=> first AS goes_on",
        )
    )
    preceding_window = (
        f"OVER ({_BY_SECTION} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    latest_start = (
        f"max(before + coalesce(start, IF(goes_on, NULL, 1))) {preceding_window}"
    )
    chain_starts = sections.selectExpr(
        "file", "section", f"IF(goes_on, {latest_start} - before, 1) AS begun"
    )
    joined = lookup_join(chained, chain_starts, ["file", "section"], "inner", ["first"])
    return joined.selectExpr("first", "nth - coalesce(start, begun) AS rank")


def _assemble_multiline_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Return a row per line of each well-formed multiline record, with its text on the first."""
    bucketed = lines.selectExpr("*", f"line_id DIV {_LINES_PER_BLOCK} AS block")
    span_lines = lookup_join(
        bucketed, _candidate_spans(lines, n_fields), ["block"], "inner", ["line_id"]
    )
    span_lines = span_lines.filter("line_id BETWEEN first AND last")
    n_commas = _count_unquoted_commas("""IF(line_id = first, '', '"') || value""")
    spans = span_lines.groupBy("file", "first", "last").agg(
        *named(n_commas=f"sum({n_commas})")
    )

    # When a line could both end one record and start the next, keep alternating spans.
    ranks = _chain_ranks(spans.filter(f"n_commas = {n_fields - 1}"))
    records = span_lines.join(ranks.filter("rank % 2 = 0"), "first").groupBy(
        "first", "last"
    )
    text = r"array_join(sort_array(collect_list(struct(line_id, value))).value, '\n')"
    record_lines = records.agg(*named(text=text)).selectExpr(
        "*", "explode(sequence(first, last)) AS line_id"
    )
    return record_lines.selectExpr(
        "line_id", "first", "IF(line_id = first, text, NULL) AS text"
    )


def read_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Read raw CSV records as ``line_id``, ``file_name``, ``line_no`` and ``line``.

    A line with an unclosed quote is merged with the following lines only if the result has
    ``n_fields`` fields. Otherwise it is its own record, and reading resumes on the next line.
    Files can be split across tasks. ``line_no`` is the record's starting line within its file.
    """
    scan = spark.read.text(path, lineSep="\n")
    scan = scan.selectExpr(
        "value", "_metadata.file_name", "xxhash64(_metadata.file_path) AS file"
    )
    lines = number_rows(scan, "line_id", within_file="line_no")
    joined = lookup_join(
        lines,
        _assemble_multiline_records(lines, n_fields),
        ["line_id"],
        "left",
        ["line_id"],
    )
    line = r"regexp_replace(coalesce(text, value), r'\r\z', '') AS line"
    record_starts = joined.filter("first IS NULL OR line_id = first")
    return record_starts.selectExpr("line_id", "file_name", "line_no", line)


def parse_records(records: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each ``line`` into the schema's columns without failing on malformed records.

    ``well_formed`` is true if the quotes are balanced and the field count matches the schema.
    ``mistyped`` lists the non-null numeric fields that are not finite numbers of their type.
    """
    split_expr = r"""regexp_extract_all(line || ',', r'\G((?:[^,"]++|"[^"]*+")*+),')"""
    fields = f"""IF(contains(line, '"'), {split_expr}, split(line, ',')) AS _fields"""
    well_formed = (
        f"""size(_fields) = {len(schema)} AND regexp_count(line, '"') % 2 = 0"""
    )

    def unquote_field(position: int) -> str:
        raw = f"get(_fields, {position})"
        unquoted = f"""replace(regexp_replace({raw}, '"((?:[^"]++|"")*+)"', '$1'), '""', '"')"""
        return f"""IF(contains({raw}, '"'), {unquoted}, nullif({raw}, ''))"""

    def cast_field(name: str, dtype: str) -> str:
        if dtype not in NUMBER_FORMATS:
            return f"_text.{name}"
        number = f"try_cast(_text.{name} AS {dtype})"
        is_valid = rf"_text.{name} RLIKE r'\A *{NUMBER_FORMATS[dtype]} *\z' AND NOT isnan(0D * {number})"
        return f"IF({is_valid}, {number}, NULL)"

    text_fields = ", ".join(
        f"{unquote_field(position)} AS {name}" for position, name in enumerate(schema)
    )
    numeric_columns = [
        name for name, dtype in schema.items() if dtype in NUMBER_FORMATS
    ]
    failed_casts = ", ".join(
        f"IF({n} IS NULL AND _text.{n} IS NOT NULL, '{n}', NULL)"
        for n in numeric_columns
    )
    return (
        records.selectExpr("*", fields)
        .selectExpr(
            "*", f"{well_formed} AS well_formed", f"struct({text_fields}) AS _text"
        )
        .selectExpr(
            "*",
            *(f"{cast_field(name, dtype)} AS {name}" for name, dtype in schema.items()),
        )
        .selectExpr("*", f"array_compact(array({failed_casts})) AS mistyped")
        .drop("_fields", "_text")
    )
