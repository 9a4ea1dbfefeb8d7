"""An exact Jaccard self-join on word shingles: the grouped prefix join (Bouros et al. 2012).

1. Documents with identical shingle sets are deduplicated into one *member*. Members with the same
   prefix and size form a *group*. Two sets can only be similar if their prefixes share a shingle.
2. Groups that share a prefix shingle are assigned to a *cell* keyed by their minimum group id, so
   a cluster of near-duplicates is compared in a few cells rather than once per shingle.
3. Each cell filters its group pairs by size, prefix overlap and position, expands the candidates
   to member pairs, and verifies them by exact overlap. Large cells are split into blocks.

Pairs are only materialized as entries of a block's matrix. Tasks emit one row per linked member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from domigrid.functions import named
from domigrid.llm import arrays, shingles
from domigrid.llm.tables import KEY_COLUMNS, with_row_key, unwrap_rows
from domigrid.operators.graph import connected_components, compute_component_labels
from domigrid.operators.skew import hint_build_side, lookup_join
from domigrid.runtime import checkpoint, repartition_by_key, write_scratch

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8
SHINGLES_PER_BLOCK = 400_000
MEMBERS_PER_BLOCK = 1000

# Prefixes are extended by 1/N of their length; the required overlap grows by the same amount.
_PREFIX_EXTENSION = 8
_COLUMNS_PER_BATCH = 4096
_LINKS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "root": pa.binary(), "n_links": pa.int64()}
)


class Sets(NamedTuple):
    """Integer sets stored contiguously in one flat array."""

    items: np.ndarray
    sizes: np.ndarray

    def take(
        self, indices: np.ndarray, prefix_lengths: np.ndarray | None = None
    ) -> "Sets":
        """Select sets by index, optionally truncated to ``prefix_lengths``."""
        sizes = self.sizes[indices] if prefix_lengths is None else prefix_lengths
        return Sets(
            self.items[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(self.sizes)[indices], sizes
                )
            ],
            sizes,
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return left-by-right intersection sizes. Entries for self-pairs are not valid."""
        order = np.argsort(self.items)
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        is_first = arrays.is_first(self.items[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        set_ids = set_ids[is_shared]
        item_ids = np.cumsum(is_first[is_shared]) - 1
        counts = np.zeros((len(left), len(right)), np.int64)
        for chunk in arrays.find_runs(item_ids // _COLUMNS_PER_BATCH):
            columns = item_ids[chunk] % _COLUMNS_PER_BATCH
            incidence = np.zeros((len(self.sizes), columns[-1] + 1), np.float32)
            incidence[set_ids[chunk], columns] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts


@dataclass(frozen=True)
class SimilarityMeasure:
    """Jaccard similarity parameters and the executor-side steps of the join."""

    width: int
    threshold: Fraction
    levels: Broadcast

    def sets(self, texts: pa.Array) -> Sets:
        chunks = [texts[rows] for rows in arrays.chunk_texts(texts)]
        parts = [
            shingles.compute_shingle_sets(chunk, self.width, self.levels.value)
            for chunk in chunks
        ]
        return Sets(*map(np.concatenate, zip(*parts)))

    def prefixes(self, sets: Sets) -> Sets:
        """Return each set's prefix, slightly longer than the most shingles a match can lack."""
        num, denom = self.threshold.as_integer_ratio()
        max_missing = sets.sizes * (denom - num) // denom
        prefix_lengths = np.minimum(
            max_missing + max_missing // _PREFIX_EXTENSION + 1, sets.sizes
        )
        return sets.take(np.arange(len(sets.sizes)), prefix_lengths)

    def is_enough(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the overlaps that meet the Jaccard threshold for the given set sizes."""
        num, denom = self.threshold.as_integer_ratio()
        return overlap * (denom + num) >= (left_sizes[:, None] + right_sizes) * num

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with the size, digest and prefix of its shingle set."""
        for batch in arrays.split_batches(batches):
            sets = self.sets(batch["text"])
            shingle_arrays = np.split(sets.items, np.cumsum(sets.sizes)[:-1])
            passthrough = batch.drop_columns("text")
            new_columns = [sets.sizes, map(xxhash.xxh3_128_digest, shingle_arrays)]
            columns = [
                *passthrough.columns,
                *map(pa.array, new_columns),
                arrays.to_list_array(*self.prefixes(sets)),
            ]
            yield pa.record_batch(
                columns, [*passthrough.column_names, "size", "digest", "prefix"]
            )

    def candidates(self, sets: Sets, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Filter group pairs and expand the result to a left-by-right mask of candidate members."""
        prefixes, groups = self.prefixes(sets), {}
        keys = zip(
            np.split(prefixes.items, np.cumsum(prefixes.sizes)[:-1]),
            sets.sizes.tolist(),
        )
        representatives = [
            groups.setdefault((prefix.tobytes(), size), i)
            for i, (prefix, size) in enumerate(keys)
        ]
        representatives, group_ids = np.unique(representatives, return_inverse=True)
        prefixes = prefixes.take(representatives)
        sizes = sets.sizes[representatives]
        a, left_inverse = np.unique(group_ids[left], return_inverse=True)
        b, right_inverse = np.unique(group_ids[right], return_inverse=True)

        # Positional filter: further overlap is bounded by the suffix of the set whose prefix ends first.
        last_items = prefixes.items[np.cumsum(prefixes.sizes) - 1]
        suffix_sizes = sizes - prefixes.sizes
        prefix_overlap = np.where(
            a[:, None] == b, prefixes.sizes[b], prefixes.overlaps(a, b)
        )
        max_overlap = prefix_overlap + np.where(
            last_items[a, None] <= last_items[b], suffix_sizes[a, None], suffix_sizes[b]
        )
        max_overlap = np.minimum(max_overlap, np.minimum(sizes[a, None], sizes[b]))
        is_candidate = (prefix_overlap > 0) & self.is_enough(
            max_overlap, sizes[a], sizes[b]
        )
        return is_candidate[np.ix_(left_inverse, right_inverse)]

    def link(self, blocks: pa.Table) -> pa.Table:
        """Join two compressed blocks of a cell, or self-join a single block.

        For each linked member, return the number of linked documents and a ``root`` identifying
        its local component. A pair is counted only in the lowest cell that contains both members.
        """
        sides = [
            pa.ipc.open_stream(packed.as_buffer()).read_all()
            for packed in blocks["packed"]
        ]
        members = pa.concat_tables(sides)
        block_ids = np.repeat(range(len(sides)), [*map(len, sides)])
        left = np.flatnonzero(block_ids == 0)
        right = np.flatnonzero(block_ids == block_ids[-1])
        sets = self.sets(members["text"].combine_chunks())
        pair_mask = self.candidates(sets, left, right)
        pair_mask &= (block_ids[left, None] != block_ids[right]) | (
            left[:, None] < right
        )
        pair_mask &= Sets(*arrays.flat(members["earlier"])).overlaps(left, right) == 0
        if not pair_mask.any():
            return _LINKS_SCHEMA.empty_table()

        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        left = left[rows]
        right = right[columns]
        pair_mask = pair_mask[np.ix_(rows, columns)]
        pair_mask &= self.is_enough(
            sets.overlaps(left, right), sets.sizes[left], sets.sizes[right]
        )
        copies = members["copies"].to_numpy()
        n_links = np.zeros(len(block_ids), np.int64)
        n_links[left] += pair_mask @ copies[right]
        n_links[right] += copies[left] @ pair_mask
        a, b = np.nonzero(pair_mask)
        root = compute_component_labels(np.stack([left[a], right[b]]), len(block_ids))
        link_columns = [members["digest"], members["digest"].take(root), n_links]
        return pa.table(link_columns, schema=_LINKS_SCHEMA).filter(n_links > 0)


def _find_shared_prefix_shingles(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per group and shared prefix shingle, with the ``cell`` of its posting list.

    Posting lists of rare shingles are short and are filtered by size in one shuffle. Those of
    frequent shingles are pre-aggregated to their minimum group id before the shuffle.
    """
    num, denom = threshold.as_integer_ratio()
    postings = groups.selectExpr(
        "grp", "int(size) AS size", "explode(prefix) AS shingle"
    )
    size_window = "PARTITION BY shingle ORDER BY size"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    rare = postings.filter(f"NOT {shingles.is_frequent('shingle')}").selectExpr(
        "grp",
        "size",
        f"min(grp) OVER ({size_window} {full_frame}) AS cell",
        f"""lag(size) OVER ({size_window}) * {denom}L >= size * {num}L
            OR size * {denom}L >= lead(size) OVER ({size_window}) * {num}L AS has_partner""",
    )
    frequent = postings.filter(shingles.is_frequent("shingle"))
    shingle_cells = frequent.groupBy("shingle").agg(
        *named(cell="min(grp)", has_partner="count(*) > 1")
    )
    shingle_cells = shingle_cells.filter("has_partner")
    frequent = lookup_join(
        frequent, shingle_cells, ["shingle"], "inner", spread_by=["grp"]
    )
    return (
        rare.union(frequent.select(*rare.columns))
        .filter("has_partner")
        .drop("has_partner")
    )


def _find_candidate_cells(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sorted ``cells`` where each group may have matches, including within the group.

    Extended prefixes of similar sets share more than ``slack`` shingles (Wang, Li and Feng 2012),
    so groups at or below that bound are pruned. Each side of a pair can also skip cells totalling
    half that many shingles, such as those from incidentally shared sentences, and still share a
    cell with the other. A cell is also dropped if all its groups have their highest shingle count
    in the same other cell, since they are compared there too.
    """
    num, denom = threshold.as_integer_ratio()
    min_match_size = f"size * {num}L DIV {denom}"
    slack = f"({min_match_size} * {denom - num} DIV {denom} DIV {_PREFIX_EXTENSION})"
    shared_counts = (
        _find_shared_prefix_shingles(groups, threshold)
        .groupBy("grp", "size", "cell")
        .count()
    )
    intra_group = groups.filter("has_partner").selectExpr(
        "grp", "int(size)", "grp", f"{slack} + 1", "true"
    )
    group_cells = (
        shared_counts.selectExpr("*", "false AS is_several")
        .union(intra_group)
        .groupBy("grp", "size")
    )
    group_cells = group_cells.agg(
        *named(n_shared="sum(count)", is_several="bool_or(is_several)"),
        *named(by_worth="sort_array(collect_list(struct(count, cell)))"),
    )
    n_skipped = f"""aggregate(by_worth.count, struct(0L AS worth, 0 AS n), (so_far, more) ->
        struct(so_far.worth + more AS worth,
            so_far.n + int(2 * (so_far.worth + more) <= {slack}) AS n)).n"""
    assignments = group_cells.filter(f"n_shared > {slack}").selectExpr(
        "grp",
        "is_several",
        "element_at(by_worth, -1).cell AS best",
        f"explode(array_distinct(slice(by_worth.cell, {n_skipped} + 1, size(by_worth)))) AS cell",
    )
    assignments = checkpoint(assignments)
    is_redundant = (
        "sum(1 + int(is_several)) = 1 OR min(best) = max(best) AND min(best) <> cell"
    )
    redundant_cells = (
        assignments.groupBy("cell")
        .agg(*named(needless=is_redundant))
        .filter("needless")
    )
    retained = lookup_join(
        assignments, redundant_cells, ["cell"], "left", ["grp"]
    ).filter("needless IS NULL")
    return retained.groupBy("grp").agg(*named(cells="sort_array(collect_list(cell))"))


def _assign_blocks(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Return one row per member and ``cell``, with its assigned ``block`` and ``earlier`` cells."""
    assignments = members.selectExpr(
        "*", "posexplode(cells) AS (nth, cell)"
    ).selectExpr(
        *KEY_COLUMNS,
        "digest",
        "copies",
        "size",
        "cell",
        "slice(cells, 1, nth) AS earlier",
    )
    load = f"greatest(size / {shingles_per_block}, 1 / {MEMBERS_PER_BLOCK})"
    assignments = checkpoint(assignments)
    block_counts = assignments.groupBy("cell").agg(
        *named(n_blocks=f"least(ceil(sum({load})), count(*))")
    )
    oversized_cells = block_counts.filter("n_blocks > 1")
    assignments = lookup_join(
        assignments, oversized_cells, ["cell"], "left", ["digest"]
    ).fillna(1, ["n_blocks"])
    return assignments.selectExpr(
        "* EXCEPT (size)", "pmod(xxhash64(digest), n_blocks) AS block"
    )


def _compress_block(members: pa.Table) -> pa.Table:
    """Serialize a block into one compressed row. Near-duplicates compress especially well."""
    key_columns = ["cell", "block", "n_blocks"]
    sink = pa.BufferOutputStream()
    payload = members.drop_columns(key_columns).combine_chunks()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, payload.schema, options=options) as stream:
        stream.write_table(payload)
    return members.select(key_columns)[:1].append_column(
        "packed", [[sink.getvalue().to_pybytes()]]
    )


def _link_similar_texts(
    assignments: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Fetch each assigned member's text once, compress the blocks, and join block pairs per cell."""
    assignment_aggs = named(
        places="collect_list(struct(cell, earlier, block, n_blocks))"
    )
    by_member = assignments.groupBy(*KEY_COLUMNS, "digest", "copies").agg(
        *assignment_aggs
    )
    member_texts = texts.join(hint_build_side(by_member), KEY_COLUMNS).dropDuplicates(
        KEY_COLUMNS
    )
    exploded = member_texts.selectExpr("digest", "copies", "text", "inline(places)")
    blocks = repartition_by_key(exploded, "cell", "block").groupBy("cell", "block")
    block_pairs = (
        blocks.applyInArrow(
            _compress_block, "cell bigint, block bigint, n_blocks bigint, packed binary"
        )
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other")
        .select(
            "cell",
            "packed",
            *named(low="least(block, other)", high="greatest(block, other)"),
        )
    )
    tasks = repartition_by_key(block_pairs, "cell", "low", "high").groupBy(
        "cell", "low", "high"
    )
    schema = "digest binary, root binary, n_links bigint"
    return checkpoint(tasks.applyInArrow(lambda blocks: measure.link(blocks), schema))


def _find_components(
    keyed_docs: DataFrame, width: int, threshold: float, shingles_per_block: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``size``, ``n_links`` and its component's ``first`` row."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    texts = keyed_docs.select(*KEY_COLUMNS, "row.doc_id", "text")
    levels = keyed_docs.sparkSession.sparkContext.broadcast(
        shingles.estimate_frequency_levels(texts, width)
    )
    measure = SimilarityMeasure(
        width, Fraction(threshold).limit_denominator(10**6), levels
    )
    schema = f"{texts.drop('text').schema.toDDL()}, size bigint, digest binary, prefix array<long>"
    signatures = texts.mapInArrow(measure.describe, schema)
    signatures = write_scratch(
        signatures.selectExpr("*", "xxhash64(size, prefix) AS grp")
    )
    non_empty = signatures.filter("size > 0")

    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, id, tag)"
    members = non_empty.groupBy("digest", "grp", "size")
    members = checkpoint(
        members.agg(*named(copies="count(*)", first=f"min({sort_key})"))
    )
    digests_differ = "min(xxhash64(digest)) < max(xxhash64(digest))"
    groups = write_scratch(
        non_empty.groupBy("grp", "size", "prefix").agg(
            *named(has_partner=digests_differ)
        )
    )
    representatives = members.select("*", "first.id", "first.tag").drop("first")
    candidates = lookup_join(
        representatives,
        _find_candidate_cells(groups, measure.threshold),
        ["grp"],
        "inner",
        ["digest"],
    )
    links = _link_similar_texts(
        _assign_blocks(candidates, shingles_per_block), texts.drop("doc_id"), measure
    )

    components = connected_components(links.selectExpr("digest AS a", "root AS b"))
    members = checkpoint(
        members.join(components.toDF("digest", "component"), "digest", "left")
        .join(
            links.groupBy("digest").agg(*named(n_links="sum(n_links)")),
            "digest",
            "left",
        )
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, digest) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    canonical_rows = members.groupBy("component").agg(*named(first="min(first)"))
    members = lookup_join(
        members.drop("first"), canonical_rows, ["component"], "inner", ["digest"]
    )
    labelled = lookup_join(
        signatures.drop("prefix", "grp"), members, ["digest"], "left", KEY_COLUMNS
    )
    return labelled.selectExpr(
        *KEY_COLUMNS,
        "doc_id",
        "size",
        "coalesce(n_links, 0) AS n_links",
        f"nvl(first, {sort_key}) AS first",
    )


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles meet a Jaccard ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each input row of ``doc_id`` and
    ``text`` produces one row of ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of other rows it links to). Other columns are
    ignored.

    Null texts and texts without words have no links. Duplicate rows link to each other. Rows with
    the same id are treated as separate documents. Rows with null ids are included, and a component
    containing only such rows has a null id. Empty input returns an empty DataFrame.
    """
    return _find_components(
        with_row_key(docs), width, threshold, shingles_per_block
    ).selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id in each connected component of ``jaccard_join``.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    keyed_docs = with_row_key(docs)
    components = _find_components(keyed_docs, width, threshold, SHINGLES_PER_BLOCK)
    is_first = "bool_or(id = first.id AND tag = first.tag)"
    key_stats = components.groupBy(*KEY_COLUMNS).agg(
        *named(is_first=is_first, n_rows="count(*)")
    )
    flagged = keyed_docs.drop("text").join(
        hint_build_side(key_stats.filter("NOT is_first OR n_rows > 1")),
        KEY_COLUMNS,
        "left",
    )
    deduplicated = flagged.filter("is_first").dropDuplicates(KEY_COLUMNS)
    return unwrap_rows(flagged.filter("is_first IS NULL").union(deduplicated))
