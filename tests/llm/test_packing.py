"""Tests for sequence packing against the reference tokenizer and sequential deficit round-robin."""

import pickle
import random
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from domigrid.llm import packing, token_ids
from domigrid.llm.queries import get_tokenizer_path
from tests.llm.corpus import frame, edge_case_documents, prose

LENGTH_SCHEMA = "row_no bigint, source string, rank bigint, doc_tokens bigint"


def rebuild_token_stream(pieces: list, window_size: int) -> list[tuple]:
    """Return the (row_no, token index) at each position, asserting that pieces are contiguous."""
    stream = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(len(stream), window_size)
        assert 0 < piece.length <= window_size - piece.offset
        stream += [(piece.row_no, piece.start + n) for n in range(piece.length)]
    return stream


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 300)
    path = get_tokenizer_path().replace("byte_bpe_50k.json", vocabulary)
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "a",
        "Zb",
        "é",
        "7",
        ".",
        ",",
        "'s",
        "'",
        "😀",
    ]
    parts += ["<|endoftext|>", "\x1f", "\r\n", "!", "×", "÷", "ß", "Ü", "í", "à"]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    encoder = token_ids.CachingEncoder(path)
    for n_parts in (1, 4, 30, 30, 4):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(n_parts))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("rounds_per_lane", [1000, 3])
def test_parallel_packing_matches_sequential_deficit_round_robin(
    spark, rounds_per_lane
):
    rng = random.Random(2)
    window_size = 21
    weights = {"a": 2, "b": 1, None: 1}
    sources = ["a"] * 60 + ["b"] * 30 + [None] * 30
    rows = [
        (n, source, rng.randrange(9), 1 + n % 30) for n, source in enumerate(sources)
    ]
    queues = {source: [] for source in ("a", None, "b")}
    for row_no, source, _, n_tokens in sorted(rows, key=lambda row: row[2]):
        queues[source] += [(row_no, n) for n in range(n_tokens)]
    expected, deficits = [], Counter()
    while any(queues.values()):
        for source, queue in queues.items():
            quota, deficits[source] = divmod(
                deficits[source] + window_size * weights[source] / 4, 1
            )
            expected += queue[: int(quota)]
            del queue[: int(quota)]
    pieces_df = packing.plan_pieces(
        spark.createDataFrame(rows, LENGTH_SCHEMA),
        window_size,
        weights,
        rounds_per_lane,
    )
    assert rebuild_token_stream(pieces_df.collect(), window_size) == expected


def test_redistributes_exhausted_queue_share_and_pools_small_sources(spark):
    sizes = {"a": 300, "b": 2000, "c": 150, "d": 40, "e": 30}
    rows = [(n, source, 0, size) for n, (source, size) in enumerate(sizes.items())]
    pieces_df = packing.plan_pieces(
        spark.createDataFrame(rows, LENGTH_SCHEMA), 100, {"a": 3, "b": 1}, 2, 4
    )
    stream = rebuild_token_stream(pieces_df.collect(), 100)
    assert sorted(stream) == [(row[0], n) for row in rows for n in range(row[3])]
    assert Counter(row_no for row_no, _ in stream[:100]) == {0: 75, 1: 25}
    assert {row_no for row_no, _ in stream[400:2300]} == {1}


@pytest.mark.parametrize("window, rounds_per_lane", [(10, 3), (1, 1)])
def test_small_source_absent_from_some_lanes_is_packed_once(
    spark, window, rounds_per_lane
):
    rows = [(0, "a", 0, 200), (1, "b", 0, 190), (2, "c", 0, 3)]
    lengths_df = spark.createDataFrame(rows, LENGTH_SCHEMA)
    pieces_df = packing.plan_pieces(lengths_df, window, rounds_per_lane=rounds_per_lane)
    stream = rebuild_token_stream(pieces_df.collect(), window)
    assert sorted(stream) == [(row[0], n) for row in rows for n in range(row[3])]


def test_packs_each_token_once_and_preserves_source_mixture_per_window(spark):
    rows = [
        (n, prose(40 * n, n), "abc"[n % 3]) for n in range(30)
    ] + edge_case_documents()
    pieces_df = packing.pack_documents(
        frame(spark, rows), get_tokenizer_path(), window=512
    )
    pieces = pieces_df.collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    n_tokens = len(rebuild_token_stream(pieces, 512))

    tokens_by_doc = defaultdict(list)
    mixtures = defaultdict(Counter)
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.row_no, piece.doc_id] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
        mixtures[piece.sequence_id][piece.source] += piece.length
        totals[piece.source] += piece.length
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 1) for doc_id, text, _ in rows
    )
    assert (
        Counter((doc_id, *ids) for (_, doc_id), ids in tokens_by_doc.items())
        == expected
    )
    for sequence_id in range(n_tokens // 512):
        assert all(
            abs(mixtures[sequence_id][s] - 512 * totals[s] / n_tokens) <= 4
            for s in totals
        )

    windows = packing.assemble_windows(pieces_df).orderBy("sequence_id").collect()
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert b"".join(window.ids for window in windows) == b"".join(
        piece.ids for piece in sorted_pieces
    )


def test_broadcast_encoder_unpickles_without_domigrid_installed(tmp_path):
    pickled = pickle.dumps(
        packing.PickleByValue(token_ids.CachingEncoder(get_tokenizer_path()))
    )
    script = "import pickle, sys; sys.modules['domigrid'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_queue_respects_order_by(spark):
    docs_df = frame(spark, [(n, prose(5, n), "a") for n in range(9)])
    pieces_df = packing.pack_documents(
        docs_df, get_tokenizer_path(), order_by=-F.col("doc_id")
    )
    assert [piece.doc_id for piece in pieces_df.orderBy("offset").collect()] == list(
        range(8, -1, -1)
    )


def test_follow_ranks_tracks_changing_source_mixture(spark):
    sources = "aaab" * 160 + "b" * 640 + "abbc" * 160
    rows = [(n, source, n, 10) for n, source in enumerate(sources)]
    lengths_df = spark.createDataFrame(rows, LENGTH_SCHEMA)
    pieces_df = packing.plan_pieces(
        lengths_df, 100, rounds_per_lane=7, follow_ranks=True
    )
    stream = rebuild_token_stream(pieces_df.collect(), 100)
    assert sorted(stream) == [(row[0], n) for row in rows for n in range(10)]
    targets = [{"a": 75, "b": 25}, {"b": 100}, {"a": 25, "b": 50, "c": 25}]
    for sequence_id, window in enumerate(batched(stream, 100)):
        assert (
            Counter(sources[row_no] for row_no, _ in window)
            == targets[sequence_id // 64]
        )


@pytest.mark.parametrize("seed", [0, 1])
def test_follow_ranks_packs_each_token_once_on_skewed_input(spark, seed):
    rng = random.Random(seed)
    sizes = rng.choices([1, 2, 17, 90, 2500], [5, 5, 5, 5, 1], k=150)
    rows = [
        (n, rng.choice([*"aaabc", None]), n // 3, size) for n, size in enumerate(sizes)
    ]
    lengths_df = spark.createDataFrame(rows, LENGTH_SCHEMA)
    pieces_df = packing.plan_pieces(
        lengths_df, 13, rounds_per_lane=20, follow_ranks=True
    )
    stream = rebuild_token_stream(pieces_df.collect(), 13)
    assert sorted(stream) == [(row[0], n) for row in rows for n in range(row[3])]


def largest_drift(sources: list, window_size: int) -> float:
    """Return the maximum deviation, in tokens, of any source from its share at any window end."""
    totals = Counter(sources)
    running_counts = Counter()
    max_drift = 0
    for window in batched(sources, window_size):
        running_counts.update(window)
        progress = running_counts.total() / len(sources)
        max_drift = max(
            max_drift,
            *(
                abs(running_counts[source] - progress * totals[source])
                for source in totals
            ),
        )
    return max_drift


def test_preserves_share_and_order_with_more_sources_than_queues(spark):
    sources = [None, *(f"s{n}" for n in range(1, 600))]
    rows = [(n, sources[n % 600], -n, 2 + n % 600 // 6) for n in range(1200)]
    pieces_df = packing.plan_pieces(
        spark.createDataFrame(rows, LENGTH_SCHEMA), rounds_per_lane=7
    )
    stream = rebuild_token_stream(pieces_df.collect(), packing.WINDOW)
    sorted_rows = sorted(rows, key=lambda row: (row[0] % 600, row[2]))
    expected = [(row[0], n) for row in sorted_rows for n in range(row[3])]
    assert sorted(stream, key=lambda token: token[0] % 600) == expected
    assert largest_drift([rows[row_no][1] for row_no, _ in stream], packing.WINDOW) <= 8


def test_follow_ranks_tracks_changing_mixture_of_pooled_sources(spark):
    sources = "aaaabbcd" + "aaaacdde"
    lengths_df = spark.createDataFrame(
        [(n, s, n, 512) for n, s in enumerate(sources)], LENGTH_SCHEMA
    )
    pieces_df = packing.plan_pieces(
        lengths_df, 64, rounds_per_lane=7, max_queues=2, follow_ranks=True
    )
    stream = rebuild_token_stream(pieces_df.collect(), 64)
    assert sorted(stream) == [(row_no, n) for row_no in range(16) for n in range(512)]
    for sequence_id, window in enumerate(batched(stream, 64)):
        target = Counter(8 * (sources[:8] if sequence_id < 64 else sources[8:]))
        assert Counter(sources[row_no] for row_no, _ in window) == target


def test_applies_all_weights_with_more_weights_than_queues(spark):
    weights = {f"s{n}": 1 + n % 2 for n in range(299)} | {None: 2}
    rows = [(n, source, 0, 12) for n, source in enumerate([*weights, "x", "y"])]
    pieces_df = packing.plan_pieces(
        spark.createDataFrame(rows, LENGTH_SCHEMA), 450, weights
    )
    stream = rebuild_token_stream(pieces_df.collect(), 450)
    assert sorted(stream) == [(row[0], n) for row in rows for n in range(12)]
    assert Counter(rows[row_no][1] for row_no, _ in stream[:450]) == weights


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(frame(spark, []), get_tokenizer_path()).isEmpty()
