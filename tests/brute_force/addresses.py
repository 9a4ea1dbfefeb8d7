"""Brute-force reference implementations of the address jobs, using pairwise spatial checks."""

import math
import re
from collections import Counter
from functools import cached_property

import numpy as np

from tests.brute_force.basics import (
    bounds,
    most_common_value,
    equal_or_null,
    first_non_null,
    flat,
    fold,
    group_by,
    is_sound,
    is_zero,
    latitude_longitude,
    select_fields,
    project,
)
from tests.brute_force.files import position
from tests.brute_force.polygons import PolygonJobs, hop_distances, best_zone_by_postcode
from tests.support.jts import crossings

NULL_POSITION = (None, None)


def as_address(row: dict, point: tuple | None) -> dict:
    street = " ".join(
        part for part in select_fields(row, "tipovial nomvial") if part is not None
    )
    return row | {
        "via": street,
        "hnum": row.get("numext"),
        "cp": row.get("cp"),
        "at": point,
    }


def match_key(address: dict) -> tuple | None:
    street = fold(address["via"])
    number = fold(address["hnum"])
    return (
        (street, number)
        if address["at"] and street and re.search("[1-9]", number or "")
        else None
    )


def house_value(number: str | None) -> int | None:
    value = int(re.match("[0-9]*", fold(number) or "")[0] or 0)
    return value if 1 <= value <= 999_999 else None


def outcome(original: str | None, validated: str | None) -> str:
    if validated is None or original is None:
        return "orphan" if validated is None else "no_original"
    return "match" if original == validated else "conflict"


def mean(addresses: list[dict]) -> tuple:
    return tuple(
        math.fsum(axis) / len(addresses) for axis in zip(*(a["at"] for a in addresses))
    )


def nearest(candidates: list[tuple], radius: float) -> tuple | None:
    """Return (key, minimum distance) for the (distance, key) pairs within radius, or None.

    Candidates within 1 mm of the minimum distance are tied; the lowest key breaks the tie.
    """
    candidates = [candidate for candidate in candidates if candidate[0] <= radius]
    if not candidates:
        return None
    min_dist = min(distance for distance, _ in candidates)
    return (
        min(key for distance, key in candidates if distance <= min_dist + 0.001),
        min_dist,
    )


def snap_to_zero(distance: float) -> float:
    return 0.0 if distance < 0.001 else distance


def segment_distance(point: tuple, start: tuple, end: tuple) -> float:
    p = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    return abs(p - segment * min(1, max(0, (p / segment).real))) if segment else abs(p)


class AddressJobs(PolygonJobs):
    def holders(self, positions: list, layer: list[dict]) -> list[list[dict]]:
        """Return the rows whose repaired polygon contains each position, in layer order.

        Points on a polygon's boundary do not count as contained.
        """
        x, y = (
            np.array([pos or NULL_POSITION for pos in positions], float)
            .reshape(-1, 2)
            .T
        )
        matches = [[] for _ in positions]
        for row in layer:
            west, south, east, north = row["figure"].box
            in_bbox = np.flatnonzero(
                (x >= west) & (x <= east) & (y >= south) & (y <= north)
            )
            if len(in_bbox) and row["polygons"]:
                inside, on_edge = crossings(
                    flat(row["polygons"]), x[in_bbox], y[in_bbox]
                )
                for k in np.flatnonzero(on_edge):
                    point = self.jts.point(x[in_bbox[k]], y[in_bbox[k]])
                    geom = row["figure"].geometry
                    inside[k] = (
                        geom.contains(point)
                        and geom.getBoundary().distance(point) > 1e-7
                    )
                for k in in_bbox[inside]:
                    matches[k].append(row)
        return matches

    def located(
        self, addresses: list[dict], layer: list[dict] | None = None
    ) -> list[dict]:
        containing_polygons = self.holders(
            [a["at"] for a in addresses], self.postal if layer is None else layer
        )
        return [
            address
            | {"holders": rows, "validated": rows[0].get("cp") if rows else None}
            for address, rows in zip(addresses, containing_polygons)
        ]

    @cached_property
    def surveyed(self) -> list[dict]:
        rows = sorted(self.table("address_points"), key=lambda row: row["gid"])
        return self.located(
            [as_address(r, r["geom"] and select_fields(r["geom"], "x y")) for r in rows]
        )

    @cached_property
    def published(self) -> list[dict]:
        return self.located(self.csv_outcome[0])

    @cached_property
    def released(self) -> list[dict]:
        column_map = {"gid": "id", "via": "street", "hnum": "number", "cp": "postcode"}
        return self.located(
            [r | {new: r[old] for new, old in column_map.items()} for r in self.newest]
        )

    @cached_property
    def municipalities_holding(self) -> list[list[dict]]:
        return self.holders(
            [a["at"] for a in self.surveyed], self.usable("municipalities")
        )

    @cached_property
    def streets(self) -> dict[tuple, list[dict]]:
        by_street = group_by(
            self.surveyed,
            lambda a: (first_non_null(a["validated"], a["cp"]), fold(a["via"])),
        )
        return {
            key: rows
            for key, rows in by_street.items()
            if all(key) and not is_zero(key[0])
        }

    def _product_row(self, a: dict, best_zones: dict | None = None) -> tuple:
        names = self.final_names(a["validated"], best_zones)
        postcode = first_non_null(a["validated"], a["cp"])
        return (
            a["gid"],
            *names,
            *select_fields(a, "via hnum nomasen"),
            *latitude_longitude(a["at"]),
            postcode,
        )

    def validate_address_postcodes(self):
        for a in self.surveyed:
            is_match = equal_or_null(a["cp"], a["validated"])
            yield *select_fields(a, "gid cp validated"), *self.final_names(
                a["validated"]
            ), is_match

    def run_address_build(self):
        return [self._product_row(address) for address in self.surveyed]

    def export_address_product(self):
        return [
            (number, *row) for number, row in enumerate(self.run_address_build(), 1)
        ]

    def sample_address_product(self):
        return self.run_address_build()[:1000]

    def stream_validate_addresses(self):
        return [
            (*self._product_row(a), equal_or_null(a["cp"], a["validated"]))
            for a in self.surveyed
        ]

    def build_product_from_files(self):
        polygons = self.with_figures(
            [{"cp": None} | row for row in self.in_folder("poligonos")]
        )
        best_zones = {
            "register_municipality": best_zone_by_postcode(
                polygons, self.register_municipalities
            )
        }
        for level, layer in (("state", "estado"), ("municipality", "municipio")):
            zones = [
                zone
                for zone in self.with_figures(self.official[layer])
                if zone["valid"]
            ]
            best_zones[level] = best_zone_by_postcode(polygons, zones)
        addresses = [
            as_address(record, position(record)) for record in self.delivered_addresses
        ]
        return [
            self._product_row(address, best_zones)
            for address in self.located(addresses, polygons)
        ]

    def load_csv_addresses(self):
        for a in self.published:
            fields = select_fields(
                a, "gid estado cidade via hnum nsvia latitude longitude"
            )
            yield *fields, *(a["at"] or NULL_POSITION), a["validated"]

    def merge_postal_edition(self):
        edition = [
            row for row in self.in_folder("poligonos") if row.get("cp") is not None
        ]
        edition_postcodes = {row["cp"] for row in edition}
        for row in self.postal:
            if row["cp"] not in edition_postcodes:
                yield (
                    "base",
                    row["gid"],
                    row["cp"],
                    "kept",
                    row["geom"] and len(flat(flat(row["polygons"]))),
                )
        for row in edition:
            action = "replaced" if row["cp"] in self.by_postcode else "added"
            yield (
                "edition",
                row["gid"],
                row["cp"],
                action,
                row["shape"] and len(flat(row["shape"][1])),
            )

    def revalidate_with_new_edition(self):
        revalidated = self.located(
            self.surveyed, self.with_figures(self.in_folder("poligonos"))
        )
        for before, after in zip(self.surveyed, revalidated):
            postcode = (after if after["holders"] else before)["validated"]
            is_match = equal_or_null(before["cp"], postcode)
            yield before["gid"], before["validated"], postcode, is_match, bool(
                after["holders"]
            )

    def quality_by_municipality(self):
        for level, depth in (("municipality", 2), ("state", 1), ("country", 0)):
            groups = group_by(
                self.surveyed, lambda a, n=depth: self.final_names(a["validated"])[:n]
            )
            for names, rows in groups.items():
                outcomes = Counter(outcome(a["cp"], a["validated"]) for a in rows)
                n_zero_conflicts = sum(
                    outcome(a["cp"], a["validated"]) == "conflict" and is_zero(a["cp"])
                    for a in rows
                )
                counts = [
                    outcomes[name]
                    for name in ("orphan", "match", "conflict", "no_original")
                ]
                yield (
                    level,
                    *(*names, None, None)[:2],
                    len(rows),
                    *counts,
                    n_zero_conflicts,
                    outcomes["match"] / len(rows),
                )

    def addresses_in_other_municipality(self):
        for a, municipalities in zip(self.surveyed, self.municipalities_holding):
            assigned = self.won["municipality"].get(a["validated"])
            if (
                assigned
                and municipalities
                and assigned["gid"] != municipalities[0]["gid"]
            ):
                yield (
                    a["gid"],
                    a["validated"],
                    *select_fields(assigned, "gid nomgeo"),
                    *select_fields(municipalities[0], "gid nomgeo"),
                )

    def postcode_municipality_crosswalk(self):
        totals = Counter(a["validated"] for a in self.surveyed)
        municipalities = self.usable("municipalities")
        joined = zip(self.surveyed, self.municipalities_holding)
        counts = Counter(
            (a["validated"], m["gid"]) for a, matches in joined for m in matches
        )
        for postcode, region in self.regions.items():
            for municipality in municipalities:
                if (area := region.common_area(municipality["figure"])) > 0.1:
                    count = counts[postcode, municipality["gid"]]
                    share = count / totals[postcode] if totals[postcode] else None
                    yield (
                        postcode,
                        municipality["gid"],
                        municipality["nomgeo"],
                        area,
                        area / region.area,
                        count,
                        share,
                    )

    def postcode_adjacency(self):
        counts = Counter(
            select_fields(address, "cp validated") for address in self.surveyed
        )
        return [
            (a, b, counts[a, b])
            for a, adjacent in self.neighbours.items()
            for b in adjacent
        ]

    def boundary_edition_changes(self):
        editions = (
            self.layers["municipalities"],
            self.with_figures(self.official["municipio"]),
        )
        old, new = (
            {row["cvegeo"]: row for row in reversed(layer)} for layer in editions
        )
        positions = [a["at"] for a in self.surveyed]
        gained = Counter()
        lost = Counter()
        for before, after in zip(
            *(self.holders(positions, list(e.values())) for e in (old, new))
        ):
            before, after = (
                {row["cvegeo"] for row in rows} for rows in (before, after)
            )
            gained.update(after - before)
            lost.update(before - after)
        for code in (old.keys() | new.keys()) - {None}:
            old_row, new_row = old.get(code), new.get(code)
            names = (
                *select_fields(old_row, "nomgeo"),
                *select_fields(new_row, "nomgeo"),
            )
            change = (
                "added"
                if not old_row
                else (
                    "removed"
                    if not new_row
                    else "kept" if names[0] == names[1] else "renamed"
                )
            )
            overlap = (
                old_row["figure"].common_area(new_row["figure"])
                if old_row and new_row
                else 0.0
            )
            union = (
                sum(row["figure"].area for row in (old_row, new_row) if row) - overlap
            )
            yield code, *names, change, overlap / union if union else None, gained[
                code
            ], lost[code]

    def _distance(self, point: tuple, polygon: dict) -> float:
        return polygon["figure"].geometry.distance(self.jts.point(*point))

    def nearest_polygon_for_orphans(self):
        postcode_polygons = flat(self.by_postcode.values())
        for a in (a for a in self.surveyed if a["at"] and a["validated"] is None):
            nearby = (
                p for p in postcode_polygons if p["figure"].box_near(a["at"] * 2, 1000)
            )
            best = nearest(
                [
                    (self._distance(a["at"], p), select_fields(p, "gid cp"))
                    for p in nearby
                ],
                1000,
            )
            yield a["gid"], a["cp"], *(
                (*best[0], snap_to_zero(best[1])) if best else [None] * 3
            )

    def distance_to_claimed_postcode(self):
        for a in self.surveyed:
            if outcome(a["cp"], a["validated"]) == "conflict" and not is_zero(a["cp"]):
                polygons = [
                    p
                    for p in self.by_postcode.get(a["cp"], [])
                    if not p["figure"].is_empty
                ]
                distance = min(
                    (snap_to_zero(self._distance(a["at"], p)) for p in polygons),
                    default=None,
                )
                yield *select_fields(a, "gid cp validated"), distance

    def orphan_point_clusters(self):
        orphans = [a for a in self.surveyed if a["at"] and not a["holders"]]
        points = np.array([complex(*a["at"]) for a in orphans])
        adjacency = {
            n: np.flatnonzero(abs(points - point) <= 50).tolist()
            for n, point in enumerate(points)
        }
        unvisited = set(adjacency)
        while unvisited:
            members = sorted(hop_distances(min(unvisited), adjacency))
            unvisited -= set(members)
            cluster = [orphans[n] for n in members]
            top_postcode = most_common_value(
                a["cp"] for a in cluster if a["cp"] and not is_zero(a["cp"])
            )
            yield cluster[0]["gid"], len(cluster), *bounds(
                [a["at"] for a in cluster]
            ), top_postcode

    def match_addresses_across_sources(self):
        by_key = group_by(self.surveyed, match_key)
        for a in self.published:
            candidates = by_key[match_key(a)] if match_key(a) else []
            distances = [(math.dist(a["at"], b["at"]), b["gid"]) for b in candidates]
            count = sum(distance <= 100 for distance, _ in distances)
            yield a["gid"], *(nearest(distances, 100) or NULL_POSITION), count

    def consolidate_address_sources(self):
        higher_priority_rows = []
        for source, rows in (
            ("survey", self.surveyed),
            ("csv", self.published),
            ("open", self.released),
        ):
            by_key = group_by(higher_priority_rows, match_key)
            for a in rows:
                candidates = by_key[match_key(a)] if match_key(a) else []
                if not any(math.dist(a["at"], b["at"]) <= 100 for b in candidates):
                    postcode = first_non_null(a["validated"], a.get("cp"))
                    yield (
                        source,
                        str(a["gid"]),
                        a["via"],
                        a["hnum"],
                        *(a["at"] or NULL_POSITION),
                        postcode,
                    )
            higher_priority_rows += rows

    def validate_open_address_postcodes(self):
        for a in self.released:
            status = outcome(a["cp"], a["validated"]) if a["at"] else "no_position"
            if status == "conflict":
                status = "zero_conflict" if is_zero(a["cp"]) else "real_conflict"
            yield *select_fields(a, "id cp validated"), status, first_non_null(
                a["validated"], a["cp"]
            )

    def check_csv_places(self):
        candidates = []
        for a in self.published:
            lat, lon = select_fields(a, "latitude longitude")
            candidates += [
                project(lon, lat),
                project(lat, lon),
                project(lon and -lon, lat),
            ]
        municipalities, states = (
            self.holders(candidates, self.usable(name))
            for name in ("municipalities", "states")
        )
        for n, a in enumerate(self.published):
            variant = next((k for k in range(3) if municipalities[3 * n + k]), 3)
            status = ("inside", "swapped", "unsigned", "outside")[variant]
            containing_zones = (
                layer[3 * n + variant % 3] for layer in (states, municipalities)
            )
            names = [rows[0]["nomgeo"] if rows else None for rows in containing_zones]
            name_matches = map(
                equal_or_null,
                map(fold, select_fields(a, "estado cidade")),
                map(fold, names),
            )
            yield (
                a["gid"],
                "missing" if None in select_fields(a, "latitude longitude") else status,
                *names,
                *name_matches,
            )

    def source_coverage_by_postcode(self):
        sources = (self.surveyed, self.published, self.released)
        counts = [
            Counter(address["validated"] for address in source) for source in sources
        ]
        return [
            (postcode, *(c[postcode] for c in counts))
            for postcode in (*self.by_postcode, None)
        ]

    def postcode_gazetteer(self):
        addresses_by_postcode = group_by(self.surveyed, "validated")
        for postcode in self.by_postcode:
            rows = addresses_by_postcode[postcode]
            n_streets = len({fold(a["via"]) for a in rows} - {""})
            top_settlement = most_common_value(
                filter(None, (fold(a["nomasen"]) for a in rows))
            )
            centroid = latitude_longitude(mean(rows))
            yield postcode, *self.final_names(postcode), len(
                rows
            ), n_streets, top_settlement, *centroid

    def geocode_open_addresses(self):
        for a in self.released:
            candidates = [
                b for b in self.streets.get((a["cp"], fold(a["via"])), []) if b["at"]
            ]
            by_number, number = group_by(
                candidates, lambda b: house_value(b["hnum"])
            ), house_value(a["hnum"])
            lower = [n for n in by_number if n and number and n < number]
            higher = [n for n in by_number if n and number and n > number]
            if number and number in by_number:
                yield a["id"], "exact", *mean(by_number[number])
            elif lower and higher:
                low, high = max(lower), min(higher)
                endpoints = zip(mean(by_number[low]), mean(by_number[high]))
                yield (
                    a["id"],
                    "interpolated",
                    *(
                        p + (q - p) * (number - low) / (high - low)
                        for p, q in endpoints
                    ),
                )
            else:
                yield a["id"], "street" if candidates else "none", *(
                    mean(candidates) or NULL_POSITION
                )

    def reverse_geocode_csv_points(self):
        geocoded = [b for b in self.surveyed if b["at"]]
        x, y = np.array([b["at"] for b in geocoded]).T
        for a in (a for a in self.published if a["at"]):
            in_bbox = np.flatnonzero(
                (abs(x - a["at"][0]) <= 100) & (abs(y - a["at"][1]) <= 100)
            )
            matches = [
                (math.dist(a["at"], geocoded[n]["at"]), geocoded[n]) for n in in_bbox
            ]
            matches = sorted(
                (m for m in matches if m[0] <= 100), key=lambda m: round(m[0], 3)
            )
            for rank, (distance, b) in enumerate(matches[:3], 1):
                yield a["gid"], rank, *select_fields(b, "gid via hnum"), distance

    def snap_addresses_to_streets(self):
        lines = [
            line
            for line in self.in_layer("vial")
            if line["shape"] and line["shape"][0] == 3
        ]
        boxes = np.array([bounds(flat(line["shape"][1])) for line in lines]).reshape(
            -1, 4
        )
        for record in self.delivered_addresses:
            candidates, result = [], [None] * 5
            if point := position(record):
                for n in np.flatnonzero(
                    ((boxes[:, :2] - 50 <= point) & (boxes[:, 2:] + 50 >= point)).all(1)
                ):
                    segments = flat(
                        zip(path, path[1:]) for path in lines[n]["shape"][1]
                    )
                    distance = min(
                        segment_distance(point, *segment) for segment in segments
                    )
                    candidates.append(
                        (
                            distance,
                            select_fields(lines[n], "source_file record_no nomvial"),
                        )
                    )
            if best := nearest(candidates, 50):
                same_name = equal_or_null(fold(best[0][2]), fold(record.get("nomvial")))
                result = [*best[0], snap_to_zero(best[1]), same_name]
            yield record["source_file"], record["record_no"], *result

    def addresses_per_block(self):
        blocks = self.with_figures(
            [b for b in self.in_layer("manzana") if b["shape"] and b["shape"][0] == 5]
        )
        matches = self.holders(
            [position(record) for record in self.delivered_addresses], blocks
        )
        counts = Counter(block["gid"] for block in flat(matches))
        for block in blocks:
            area = block["figure"].area
            count = counts[block["gid"]]
            yield (
                *select_fields(block, "source_file record_no cvegeo"),
                area,
                count,
                1e4 * count / area if area else None,
            )

    def name_orphan_addresses(self):
        states = self.holders([a["at"] for a in self.surveyed], self.usable("states"))
        for a, *containing_zones in zip(
            self.surveyed, states, self.municipalities_holding
        ):
            if a["at"] and a["validated"] is None:
                state, municipality = (
                    rows[0] if rows else None for rows in containing_zones
                )
                yield a["gid"], a["cp"], *select_fields(
                    state, "nomgeo"
                ), *select_fields(municipality, "gid nomgeo")

    def stray_house_numbers(self):
        for street, rows in self.streets.items():
            by_number = group_by(
                (a for a in rows if a["at"]), lambda a: house_value(a["hnum"])
            )
            numbers = sorted(by_number.keys() - {None})
            for low, number, high in zip(numbers, numbers[1:], numbers[2:]):
                endpoints = mean(by_number[low]), mean(by_number[high])
                for a in by_number[number]:
                    distance = min(
                        math.dist(a["at"], endpoint) for endpoint in endpoints
                    )
                    if math.dist(*endpoints) <= 100 < distance:
                        yield a["gid"], *street, number, distance

    def suggest_polygon_postcodes(self):
        eligible = (a for a in self.surveyed if a["holders"] and is_sound(a["cp"]))
        for (gid, current), rows in group_by(
            eligible, lambda a: select_fields(a["holders"][0], "gid cp")
        ).items():
            [(suggested, count)] = Counter(a["cp"] for a in rows).most_common(1)
            if suggested != current and count >= 3 and count > len(rows) / 2:
                problem = (
                    "missing"
                    if current is None
                    else "outvoted" if is_sound(current) else "malformed"
                )
                yield gid, current, problem, suggested, count, len(rows)

    def postcode_edition_moves(self):
        edition = [
            row for row in self.in_folder("poligonos") if row.get("cp") is not None
        ]
        unchanged = [
            row
            for row in self.postal
            if row["cp"] not in {new["cp"] for new in edition}
        ]
        joined = (
            self.located(self.surveyed, layer)
            for layer in (self.with_figures(edition), unchanged)
        )
        transitions = Counter(
            (before["validated"], (new if new["holders"] else old)["validated"])
            for before, new, old in zip(self.surveyed, *joined)
        )
        totals = Counter(address["validated"] for address in self.surveyed)
        return [
            (old, new, n, n / totals[old])
            for (old, new), n in transitions.items()
            if old != new
        ]
