"""Pack documents into training windows that each mix the sources in target proportions.

Each source is a queue of tokens, served by deficit round-robin (Shreedhar and Varghese 1995): every
round adds a queue's quantum to its deficit, dequeues as many whole tokens as the deficit covers,
and carries over the remainder. The quanta of a round sum to one window. They may vary over time so
that the windows follow a curriculum's source mixture.

Rounds are partitioned across tasks in contiguous ranges called *lanes*. A queue's cumulative credit
before any round is known in advance, so each lane starts with exactly the previous lane's final
deficits, and the result matches a sequential pass over the corpus. Lanes process only document
lengths; token ids are shuffled once.

When there are many sources, the small ones are pooled in one queue. A second scheduling level
splits their documents into turns and interleaves them to share the pool's quantum proportionally.
"""

import pickle
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from domigrid.functions import named
from domigrid.llm import arrays, token_ids
from domigrid.operators.ordering import with_exclusive_prefix_sum
from domigrid.operators.skew import lookup_join
from domigrid.runtime import repartition_by_key, write_scratch

WINDOW = 2048
EOS_TOKEN_ID = 1
ROUNDS_PER_LANE = 256
MAX_QUEUES = 256
# Limits on the number and length (in windows) of the segments that approximate a curriculum.
MAX_SEGMENTS = 256
MIN_SEGMENT_WINDOWS = 64

# Credit uses fixed-point arithmetic so that every task computes the same deficits.
_UNIT = 2**14
_ENCODE_CHUNK_BYTES = 2**21
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["row_no", "start", "length", "sequence_id", "offset"], pa.int64())
)


@dataclass(frozen=True)
class Schedule:
    """The per-queue quanta for each phase of deficit round-robin.

    A *phase* lasts until a milestone is reached, or until a queue is exhausted and its share is
    redistributed. ``credits`` holds each queue's cumulative credit at the start of each phase.
    """

    totals: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls,
        totals: np.ndarray,
        weights: np.ndarray,
        window: int,
        milestones: Iterable[np.ndarray] = (),
    ) -> "Schedule":
        """Target each milestone (cumulative tokens per queue), then schedule the rest by weight."""
        phases = []
        first_round = 0
        credit = np.zeros_like(totals)
        for milestone in milestones:
            credit_needed = milestone * _UNIT - credit
            if n_rounds := credit_needed.sum() // (window * _UNIT):
                quanta = (credit_needed / credit_needed.sum() * window * _UNIT).astype(
                    np.int64
                )
                quanta = np.minimum(quanta, credit_needed // n_rounds)
                phases.append((first_round, credit, quanta))
                first_round = first_round + n_rounds
                credit = credit + n_rounds * quanta

        remaining = totals * _UNIT - credit
        while (is_active := credit < totals * _UNIT).any():
            shares = (
                weights * is_active
                if weights[is_active].any()
                else remaining * is_active
            )
            quanta = np.ceil(shares / shares.sum() * window * _UNIT).astype(np.int64)
            phases.append((first_round, credit, quanta))
            credit_needed = (totals * _UNIT - credit)[quanta > 0]
            n_rounds = (-(-credit_needed // quanta[quanta > 0])).min()
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        return cls(totals, *map(np.array, zip(*phases)))

    def phase_of(self, round_no: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.first_rounds, round_no, "right") - 1

    def state_before(self, round_no: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each queue's served token count and deficit at the start of a round."""
        phase = self.phase_of(round_no)
        credit = (
            self.credits[phase]
            + (round_no - self.first_rounds[phase]) * self.quanta[phase]
        )
        return np.divmod(np.minimum(credit, self.totals * _UNIT), _UNIT)

    def round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round that serves each of the given token offsets in a queue."""
        required_credit = (token_offsets + 1) * _UNIT
        phase = np.searchsorted(self.credits[:, queue], required_credit) - 1
        shortfall = required_credit - self.credits[phase, queue]
        return self.first_rounds[phase] + (shortfall - 1) // self.quanta[phase, queue]

    def serve(self, rounds: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-queue token counts served before ``rounds`` and in each of them."""
        served, deficits = self.state_before(rounds.start)
        remaining, turns = self.totals - served, []
        for quanta in self.quanta[self.phase_of(np.array(rounds))]:
            deficits = deficits + quanta
            dequeued = np.minimum(deficits // _UNIT, remaining)
            remaining = remaining - dequeued
            deficits = np.where(remaining > 0, deficits - dequeued * _UNIT, 0)
            turns.append(dequeued)
        return served, np.array(turns)


def _pack_lane(
    documents: pa.Table, schedule: Schedule, rounds: range, window: int
) -> pa.Table:
    """Split a lane's turns into pieces at document and window boundaries.

    Input offsets (including ``place``) index the concatenated queues. Output offsets index the
    packed token stream.
    """
    served, turns = schedule.serve(rounds)
    if not turns.any():
        return _PIECE_SCHEMA.empty_table()
    queue_heads = arrays.lengths_to_offsets(schedule.totals)[:-1] + served
    input_offsets = (queue_heads + np.cumsum(turns, axis=0) - turns)[turns > 0]
    lengths = turns[turns > 0]
    *output_offsets, end = served.sum() + arrays.lengths_to_offsets(lengths)
    output_offsets = np.array(output_offsets)

    window_starts = np.arange(-(-served.sum() // window) * window, end, window)
    split_turns = np.searchsorted(output_offsets, window_starts, "right") - 1
    # A document in a small queue may span a whole lane without any of its tokens being served.
    documents = documents.filter(turns.any(axis=0)[documents["queue"]]).sort_by("place")
    doc_starts = documents["place"].to_numpy()
    piece_starts = [
        input_offsets,
        input_offsets[split_turns] + window_starts - output_offsets[split_turns],
    ]
    piece_starts = np.unique(
        np.concatenate(
            [*piece_starts, np.maximum(doc_starts, queue_heads[documents["queue"]])]
        )
    )

    input_order = np.argsort(input_offsets)
    turn_idx = input_order[
        np.searchsorted(input_offsets[input_order], piece_starts, "right") - 1
    ]
    piece_ends = (input_offsets + lengths)[turn_idx]
    piece_ends[:-1] = np.minimum(piece_ends[:-1], piece_starts[1:])
    doc_idx = np.searchsorted(doc_starts, piece_starts, "right") - 1
    sequence_id, offset = np.divmod(
        output_offsets[turn_idx] + piece_starts - input_offsets[turn_idx], window
    )
    return pa.table(
        {
            "row_no": documents["row_no"].take(doc_idx),
            "start": piece_starts
            - doc_starts[doc_idx]
            + documents["skipped"].to_numpy()[doc_idx],
            "length": piece_ends - piece_starts,
            "sequence_id": sequence_id,
            "offset": offset,
        }
    )


def _compute_segment_boundaries(
    queued: DataFrame, n_segments: int, n_queues: int
) -> np.ndarray:
    """Return cumulative tokens per queue at the end of each segment (``stretch``) but the last."""
    token_counts = np.zeros((n_segments, n_queues), np.int64)
    for segment, queue, n in (
        queued.groupBy("stretch", "queue").sum("doc_tokens").collect()
    ):
        token_counts[segment, queue] = n
    return np.cumsum(token_counts, axis=0)[:-1]


def _schedule_round_robin(pooled: DataFrame, n_rounds: int) -> DataFrame:
    """Split each source's tokens in a segment evenly into non-empty turns, at most one per round.

    Each output row covers ``doc_tokens`` tokens from offset ``skipped`` in its document. ``due`` is
    the source's fractional progress, so sorting by it interleaves the sources proportionally.
    """
    keyed = pooled.selectExpr("*", "struct(stretch, source) AS part")
    with_offsets = with_exclusive_prefix_sum(
        keyed, ["stretch", "source", "rank", "row_no"], "doc_tokens", "place"
    )
    extents = with_offsets.groupBy("part").agg(
        *named(head="min(place)", total="sum(doc_tokens)")
    )
    with_offsets = lookup_join(with_offsets, extents, ["part"], "inner", ["row_no"])
    with_offsets = repartition_by_key(with_offsets, "row_no").selectExpr(
        "*", "place - head AS before", f"least(total, {n_rounds}) AS n_turns"
    )
    # tokens * turns can overflow 64 bits, so the product is computed as a decimal or decomposed.
    turn_index_sql = "CAST({} AS decimal(19)) * n_turns DIV total".format
    turn_start_sql = """{0} * (total DIV n_turns)
        + ({0} * (total % n_turns) + n_turns - 1) DIV n_turns - before""".format
    doc_turns = f"sequence({turn_index_sql('before')}, {turn_index_sql('before + doc_tokens - 1')})"
    turns = with_offsets.selectExpr("*", f"explode({doc_turns}) AS turn").selectExpr(
        "*",
        f"greatest({turn_start_sql('turn')}, 0) AS skipped",
        "(turn + 0.5D) / n_turns AS due",
    )
    length = F.expr(f"least({turn_start_sql('(turn + 1)')}, doc_tokens) - skipped")
    return turns.withColumn("doc_tokens", length).select(
        *pooled.columns, "skipped", "due"
    )


def plan_pieces(
    lengths: DataFrame,
    window: int = WINDOW,
    weights: Mapping[str | None, float] | None = None,
    rounds_per_lane: int = ROUNDS_PER_LANE,
    max_queues: int = MAX_QUEUES,
    follow_ranks: bool = False,
) -> DataFrame:
    """Split documents into pieces and assign each a window and offset; see ``pack_documents``.

    ``lengths`` has a unique ``row_no``, a ``source``, a per-source ``rank`` and ``doc_tokens``. With
    ``follow_ranks``, ranks define a global order, and the target is the source mixture along it.
    """
    spark, weights = lengths.sparkSession, weights or {}
    source_totals = lengths.groupBy("source").agg(*named(n="sum(doc_tokens)"))
    is_weighted = F.col("source").isin([name for name in weights if name is not None])
    is_weighted = F.when(F.isnull("source"), None in weights).otherwise(is_weighted)
    by_priority = source_totals.orderBy(~is_weighted, F.desc("n"), "source")
    top_sources = by_priority.take(max(max_queues - 1, len(weights)))
    if not top_sources:
        return spark.createDataFrame([], from_arrow_schema(_PIECE_SCHEMA))
    sources, totals = zip(*top_sources)
    totals = np.array(
        [*totals, lengths.agg(F.sum("doc_tokens")).first()[0] - sum(totals)]
    )
    shares = np.array([*(weights.get(source, 0) for source in sources), 0], float)

    queue_lookup = {
        "queue": range(len(sources)),
        "name": pa.array(sources, pa.string()),
    }
    queue_lookup = spark.createDataFrame(pa.table(queue_lookup))
    queued = lengths.join(F.broadcast(queue_lookup), F.expr("source <=> name"), "left")
    queued = queued.fillna(len(sources), ["queue"]).drop("name")
    if follow_ranks:
        n_segments = min(
            MAX_SEGMENTS, max(1, totals.sum() // (window * MIN_SEGMENT_WINDOWS))
        )
        segment_tokens = -(-totals.sum() // n_segments)
        queued = with_exclusive_prefix_sum(
            queued, ["rank", "row_no"], "doc_tokens", "place"
        )
        queued = queued.selectExpr(
            "* EXCEPT (place)", f"place DIV {segment_tokens} AS stretch"
        )
        milestones = _compute_segment_boundaries(queued, n_segments, len(totals))
    else:
        segment_tokens = totals[shares == 0].sum()
        milestones = ()
        queued = queued.selectExpr("*", "0L AS stretch")
    schedule = Schedule.plan(totals, shares, window, milestones)

    entries = queued.selectExpr("*", "0L AS skipped", "0D AS due")
    sort_columns = ["rank", "row_no"]
    if totals[-1]:
        is_pooled = F.col("queue") == len(sources)
        turns = _schedule_round_robin(
            queued.where(is_pooled), -(-segment_tokens // window)
        )
        entries = entries.where(~is_pooled).union(turns)
        sort_columns = ["stretch", "due", "source", *sort_columns]
    entries = entries.select("queue", *sort_columns, "skipped", "doc_tokens")
    with_offsets = with_exclusive_prefix_sum(
        entries, ["queue", *sort_columns], "doc_tokens", "place"
    )
    with_offsets = with_offsets.select(
        "row_no", "queue", "place", "skipped", "doc_tokens"
    )

    def assign_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.find_runs(batch["queue"].to_numpy()):
                queue_batch = batch[rows]
                queue = queue_batch["queue"][0].as_py()
                first_token = queue_batch["place"].to_numpy() - totals[:queue].sum()
                token_bounds = np.stack(
                    [
                        first_token,
                        first_token + queue_batch["doc_tokens"].to_numpy() - 1,
                    ]
                )
                low, high = schedule.round_of(queue, token_bounds) // rounds_per_lane
                replicated = queue_batch.take(
                    np.repeat(np.arange(len(queue_batch)), high - low + 1)
                )
                yield replicated.append_column(
                    "lane", pa.array(arrays.concat_ranges(low, high - low + 1))
                )

    def pack(documents: pa.Table) -> pa.Table:
        first_round = documents["lane"][0].as_py() * rounds_per_lane
        return _pack_lane(
            documents,
            schedule,
            range(first_round, first_round + rounds_per_lane),
            window,
        )

    lanes = with_offsets.mapInArrow(
        assign_lanes, f"{with_offsets.schema.toDDL()}, lane bigint"
    )
    return (
        repartition_by_key(lanes, "lane")
        .groupBy("lane")
        .applyInArrow(pack, from_arrow_schema(_PIECE_SCHEMA))
    )


class PickleByValue:
    """Pickles the wrapped object together with its code, which broadcasts otherwise omit."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _tokenize_texts(
    texts: DataFrame, encoder: token_ids.CachingEncoder, eos_token_id: int
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, including EOS, and their count, ``doc_tokens``.

    Each worker reuses one encoder across tasks, since a tokenizer's cache is never freed.
    """
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(
        PickleByValue(encoder)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _ENCODE_CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            passthrough = batch.drop_columns("text")
            columns = [
                *passthrough.columns,
                np.diff(offsets),
                arrays.to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(
                columns, [*passthrough.column_names, "doc_tokens", "ids"]
            )

    schema = f"{texts.drop('text').schema.toDDL()}, doc_tokens bigint, ids binary"
    return texts.mapInArrow(encode, schema)


def _explode_pieces(documents: DataFrame, dtype: np.dtype) -> DataFrame:
    """Explode each document's sorted ``pieces`` into rows, each with its slice of the ``ids``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunk_texts(batch["ids"], _ENCODE_CHUNK_BYTES):
                chunk = batch[rows]
                pieces = pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
                parent_rows = chunk.drop_columns(["ids", "pieces"])
                parent_rows = parent_rows.take(chunk["pieces"].value_parent_indices())
                ids = arrays.get_byte_buffers(chunk["ids"])[0].view(dtype).astype("<u4")
                ids = arrays.to_binary_array(
                    ids, arrays.lengths_to_offsets(pieces["length"].to_numpy())
                )
                names = [*parent_rows.column_names, *pieces.column_names, "ids"]
                yield pa.record_batch(
                    [*parent_rows.columns, *pieces.columns, ids], names
                )

    schema_df = documents.selectExpr("* EXCEPT (ids, pieces)", "inline(pieces)", "ids")
    return documents.mapInArrow(explode_batches, schema_df.schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    eos_token_id: int = EOS_TOKEN_ID,
    weights: Mapping[str | None, float] | None = None,
    order_by: Column | None = None,
) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``text`` and ``source``, and pack every token into windows.

    All windows but the last are full. ``weights`` are the sources' target proportions and default
    to their token shares, so all sources are exhausted together. Unweighted sources come after the
    weighted ones. Every weighted source has its own queue. Beyond ``MAX_QUEUES`` sources, the
    smallest unweighted ones are pooled in one queue, each keeping its share. Within a source,
    documents are sorted by ``order_by``, or else in a deterministic pseudo-random order. With
    ``order_by`` and no weights, the targets are the sources' shares of each segment of that order,
    so the windows follow a curriculum's changing mixture.

    Each output row is a piece: ``length`` token ids from ``start`` in its document, at ``offset`` in
    window ``sequence_id``. ``ids`` holds them as little-endian unsigned 32-bit integers. The row also
    has its document's ``doc_id``, ``source``, ``doc_tokens`` and a ``row_no`` unique to that
    document within the run.

    A null or empty text produces only the EOS token, and null is a valid source. Duplicate rows and
    rows with null or duplicate ids are each packed. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if window < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("window must be at least 1, and no weight may be negative")
    encoder = token_ids.CachingEncoder(tokenizer_path, eos_token_id)
    rank = F.xxhash64("doc_id", "text") if order_by is None else order_by
    columns = named(source="string(source)", text="make_valid_utf8(coalesce(text, ''))")
    encoded = _tokenize_texts(
        docs.select("doc_id", rank.alias("rank"), *columns), encoder, eos_token_id
    )
    encoded = write_scratch(
        encoded.withColumn("row_no", F.monotonically_increasing_id())
    )

    lengths = encoded.select("row_no", "source", "rank", "doc_tokens")
    is_curriculum = order_by is not None and not weights
    pieces = plan_pieces(lengths, window, weights, follow_ranks=is_curriculum)
    piece_aggs = named(
        pieces="sort_array(collect_list(struct(start, length, sequence_id, offset)))"
    )
    by_document = pieces.groupBy("row_no").agg(*piece_aggs)
    documents = encoded.drop("rank").join(by_document.hint("shuffle_hash"), "row_no")
    return _explode_pieces(documents, encoder.dtype)


def assemble_windows(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' ``ids`` concatenated in offset order."""
    sorted_ids = "sort_array(collect_list(struct(offset, ids))).ids"
    concatenated_ids = named(
        ids=f"aggregate({sorted_ids}, X'', (so_far, more) -> concat(so_far, more))"
    )
    return pieces.groupBy("sequence_id").agg(*concatenated_ids)
