"""Error-bound and invariant checks for jobs that have no exact expected output."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.brute_force import BruteForce
from tests.brute_force.addresses import outcome, segment_distance
from tests.brute_force.basics import flat, group_by, is_sound, select_fields
from tests.brute_force.files import ADDRESS_FIELDS
from tests.brute_force.texts import from_wkt
from tests.support.country import SLIVER_BLOCK, block_ring, translate_polygons
from tests.support.jts import Figure


def _polygons(wkt: str) -> list:
    return [rings for _, rings in from_wkt(wkt)[1]]


def _group_by_state(addresses: list[dict]) -> dict[str, list[dict]]:
    states = group_by(
        addresses, lambda a: "unknown" if a["cvegeo"] is None else a["cvegeo"][:2]
    )
    return states | {"all": addresses}


def _disjoint_layer(rows: list[dict], oracle: BruteForce) -> list[dict]:
    """Return the rows with parsed geometries, asserting that these are valid and do not overlap."""
    layer = [r | {"polygons": _polygons(r["wkt"])} for r in rows if r["wkt"]]
    layer = [row | {"figure": Figure(oracle.jts.read(row["wkt"]))} for row in layer]
    assert all(row["figure"].geometry.isValid() for row in layer)
    assert all(
        a["figure"].common_area(b["figure"]) < 1e-3 for a, b in combinations(layer, 2)
    )
    return layer


def stream_distinct_addresses(rows: list[dict], oracle: BruteForce) -> None:
    fields = f"{ADDRESS_FIELDS} surveyed_at"
    records = {
        a["gid"]: (*select_fields(a, fields), *select_fields(a["geom"], "x y"))
        for a in oracle.surveyed
    }
    assert all(
        select_fields(row, f"{fields} x y") == records[row["gid"]] for row in rows
    )
    assert Counter(records[row["gid"]] for row in rows) == Counter(
        set(records.values())
    )


def approx_distinct_streets(rows: list[dict], oracle: BruteForce) -> None:
    states = _group_by_state(oracle.surveyed)
    assert {row["state_code"]: row["n_addresses"] for row in rows} == {
        code: len(addresses) for code, addresses in states.items()
    }
    for row in rows:
        for column, fields in (
            ("n_streets", "nomvial"),
            ("n_houses", "nomvial numext"),
        ):
            non_null = (
                a
                for a in states[row["state_code"]]
                if None not in select_fields(a, fields)
            )
            exact = len(
                {
                    select_fields(address, f"cvegeo tipovial {fields}")
                    for address in non_null
                }
            )
            assert abs(row[column] - exact) <= max(2, 0.05 * exact)


def approx_conflict_distance_quantiles(rows: list[dict], oracle: BruteForce) -> None:
    distances = {row[0]: row[3] for row in oracle.distance_to_claimed_postcode()}
    states = _group_by_state(
        [a for a in oracle.surveyed if distances.get(a["gid"]) is not None]
    )
    assert Counter(row["state_code"] for row in rows) == dict.fromkeys(states, 5)
    for row in rows:
        ordered = sorted(
            distances[address["gid"]] for address in states[row["state_code"]]
        )
        min_rank = max(1, math.floor((row["percentile"] - 1) / 100 * len(ordered)))
        max_rank = min(
            len(ordered), math.ceil((row["percentile"] + 1) / 100 * len(ordered))
        )
        assert row["n_conflicts"] == len(ordered)
        assert (
            ordered[min_rank - 1] - 1e-6
            <= row["distance_m"]
            <= ordered[max_rank - 1] + 1e-6
        )


def approx_frequent_values(rows: list[dict], oracle: BruteForce) -> None:
    total = len(oracle.surveyed)
    columns = ADDRESS_FIELDS.split()
    exact = Counter(
        (c, a[c]) for a in oracle.surveyed for c in columns if a[c] is not None
    )
    estimates = {
        select_fields(row, "column_name field_value"): row["n_estimated"]
        for row in rows
    }
    assert {row["n_total"] for row in rows} == {total}
    assert all(
        value in estimates for value, count in exact.items() if count >= total / 100
    )
    assert all(
        abs(count - exact[v]) <= total / 200 <= exact[v]
        for v, count in estimates.items()
    )


def estimate_outcomes_from_sample(rows: list[dict], oracle: BruteForce) -> None:
    total = len(oracle.surveyed)
    sample_size = rows[0]["n_sampled"]
    exact = Counter(
        outcome(address["cp"], address["validated"]) for address in oracle.surveyed
    )
    assert len(rows) == 4 and rows[0]["n_total"] == total
    assert sum(row["n_hits"] for row in rows) == sample_size
    assert abs(sample_size - total / 20) <= 1.2 * math.sqrt(total)
    for row in rows:
        assert abs(row["share"] - exact[row["outcome"]] / total) <= 2.5 / math.sqrt(
            sample_size
        )


def _douglas_peucker_vertex_count(path: list[tuple], tolerance: float) -> int:
    """Count the vertices of a path retained by Douglas-Peucker simplification."""
    n_vertices, spans = 2, [path]
    for span in spans:
        errors = [segment_distance(vertex, span[0], span[-1]) for vertex in span]
        if max(errors) > tolerance:
            split = errors.index(max(errors))
            spans += [span[: split + 1], span[split:]]
            n_vertices += 1
    return n_vertices


def simplify_boundaries(rows: list[dict], oracle: BruteForce) -> None:
    for name in ("postal_polygons", "states", "municipalities"):
        before = {row["gid"]: row["polygons"] for row in oracle.usable(name)}
        after = [row for row in rows if row["layer"] == name]
        assert sorted(row["gid"] for row in after) == list(before)
        max_vertices = sum(
            max(4, _douglas_peucker_vertex_count(ring, 10))
            for ring in flat(flat(before.values()))
        )
        assert sum(row["n_after"] for row in after) <= max_vertices
        for row in after:
            assert_simplified(
                before[row["gid"]], _polygons(row["wkt"]), row["max_error_m"], 50
            )
            assert oracle.jts.read(row["wkt"]).isValid()


def assert_simplified(
    original: list, simplified: list, reported_error: float, tolerance: float
) -> None:
    """Assert that each ring is a subsequence of its original, with errors within tolerance."""
    assert list(map(len, original)) == list(map(len, simplified))
    errors = [0.0]
    for ring, retained in zip(flat(original), flat(simplified)):
        index = 0
        for vertex in ring[1:-1]:
            index += index + 2 < len(retained) and vertex == retained[index + 1]
            errors.append(
                segment_distance(vertex, retained[index], retained[index + 1])
            )
        assert (retained[0], retained[-1], index) == (
            ring[0],
            ring[-1],
            len(retained) - 2,
        )
    assert (
        math.isclose(max(errors), reported_error, abs_tol=1e-6)
        and reported_error <= tolerance
    )


def learn_postcode_from_location(rows: list[dict], oracle: BruteForce) -> None:
    labels = {
        address["gid"]: address["cp"] for address in oracle.surveyed if address["at"]
    }
    assert {row["gid"]: row["split"] for row in rows} == {
        gid: ("train" if gid % 5 else "test") if is_sound(label) else "unlabelled"
        for gid, label in labels.items()
    }
    train_labels = {labels[row["gid"]] for row in rows if row["split"] == "train"}
    assert all(
        row["predicted_postcode"] in train_labels and 0 <= row["confidence"] <= 1
        for row in rows
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    assert (
        np.mean([row["predicted_postcode"] == labels[row["gid"]] for row in test_rows])
        >= 0.85
    )


def learn_postcode_conflicts(rows: list[dict], oracle: BruteForce) -> None:
    labelled = (
        a for a in oracle.surveyed if is_sound(a["cp"]) and a["validated"] is not None
    )
    assert {row["gid"]: row["is_conflict"] for row in rows} == {
        address["gid"]: address["cp"] != address["validated"] for address in labelled
    }
    test_rows = group_by((row for row in rows if row["split"] == "test"), "is_conflict")
    pos_scores, neg_scores = (
        np.array([row["risk"] for row in test_rows[label]]) for label in (True, False)
    )
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.8


def close_postal_slivers(rows: list[dict], oracle: BruteForce) -> None:
    assert sorted(row["gid"] for row in rows) == [row["gid"] for row in oracle.postal]
    after = oracle.located(oracle.surveyed, _disjoint_layer(rows, oracle))
    polygon_ids = [
        [
            select_fields(a["holders"][0], "gid") if a["holders"] else None
            for a in addresses
        ]
        for addresses in (oracle.surveyed, after)
    ]
    assert all(old == new for old, new in zip(*polygon_ids) if old and new)
    assert polygon_ids[1].count(None) <= polygon_ids[0].count(None)

    [[western_edge]] = translate_polygons([[block_ring(*SLIVER_BLOCK)[:2]]])
    sliver_points = [tuple(np.mean(western_edge, axis=0) + (0.7, 0))]
    layers = (oracle.postal, _disjoint_layer(rows, oracle))
    assert [len(oracle.holders(sliver_points, layer)[0]) for layer in layers] == [0, 1]


def infer_missing_postal_polygons(rows: list[dict], oracle: BruteForce) -> None:
    inferred = _disjoint_layer(rows, oracle)
    assert not {row["cp"] for row in inferred} & set(oracle.by_postcode)
    assert all(
        new["figure"].common_area(old["figure"]) < 1e-3
        for new in inferred
        for old in oracle.postal
    )
    postcodes = {row["cp"] for row in inferred}
    unmatched = [
        a
        for a in oracle.surveyed
        if a["cp"] in postcodes and a["at"] and not a["holders"]
    ]
    n_matched = sum(
        a["cp"] == a["validated"] for a in oracle.located(unmatched, inferred)
    )
    assert n_matched >= 0.9 * len(unmatched)
