"""The jobs on polygon layers, by comparing every pair of shapes with JTS."""

from collections import defaultdict
from functools import cached_property
from itertools import combinations

import numpy as np

from tests.brute_force.basics import (
    bounds,
    equal_or_null,
    flat,
    fold,
    grouped,
    pick,
    project,
    signed_area,
    unproject,
)
from tests.brute_force.files import FileJobs
from tests.support.jts import Figure, crossings, polygons_of


def moved(polygons: list, move) -> list:
    return [
        [[move(*vertex) for vertex in ring] for ring in rings] for rings in polygons
    ]


def is_home(row: dict | None) -> bool:
    return bool(row) and (row["isolabel_ext"] or "").startswith("MX")


def winners(polygons: list[dict], zones: list[dict]) -> dict[str, dict]:
    """Each postcode's zone: the lowest id among those within 0.1 of the largest overlap."""
    found = {}
    boxes = np.array([zone["figure"].box for zone in zones]).reshape(-1, 4)

    def met_by(figure: Figure) -> list[dict]:
        near = (
            (boxes[:, :2] <= figure.box[2:]) & (boxes[:, 2:] >= figure.box[:2])
        ).all(axis=1)
        return [
            zones[n] for n in np.flatnonzero(near) if figure.meets(zones[n]["figure"])
        ]

    for postcode, rows in grouped(polygons, "cp").items():
        pairs = [
            (row["figure"].geometry, zone)
            for row in rows
            for zone in met_by(row["figure"])
        ]
        areas = [
            (own.intersection(z["figure"].geometry).getArea(), z) for own, z in pairs
        ]
        if areas and postcode is not None:
            largest = max(area for area, _ in areas)
            found[postcode] = min(
                (z for a, z in areas if a >= largest - 0.1), key=lambda z: z["gid"]
            )
    return found


def hops_from(start, neighbours: dict) -> dict:
    hops, frontier = {start: 0}, [start]
    for node in frontier:
        for other in neighbours.get(node, ()):
            if other not in hops:
                hops[other] = hops[node] + 1
                frontier.append(other)
    return hops


class PolygonJobs(FileJobs):
    def with_figures(self, rows: list[dict]) -> list[dict]:
        """Table rows or shapefile records with their polygons, validity and repaired figure."""
        layer = []
        for row in rows:
            if "geom" in row:
                polygons = polygons_of(row["geom"])
            else:
                polygons = row["shape"] and self._assembled(row["shape"][1])
            valid = None if polygons is None else self.jts.is_valid(polygons)
            figure = Figure(self.jts.repaired(polygons or []))
            extra = {"polygons": polygons, "valid": valid, "figure": figure}
            layer.append({"gid": row.get("osm_id"), **row, **extra})
        return sorted(layer, key=lambda row: row["gid"])

    def _assembled(self, rings: list) -> list:
        polygons = [[ring] for ring in rings if signed_area(ring) <= 0]
        for hole in (ring for ring in rings if signed_area(ring) > 0):
            x, y = np.array(hole).T
            around = [
                p for p in polygons if np.logical_or(*crossings(p[:1], x, y)).all()
            ]
            if around:
                around[0].append(hole)
            else:
                polygons.append([hole])
        return polygons

    @cached_property
    def layers(self) -> dict[str, list[dict]]:
        names = ("postal_polygons", "states", "municipalities", "jurisdiction_shapes")
        return {name: self.with_figures(self.table(name)) for name in names}

    @cached_property
    def postal(self) -> list[dict]:
        return self.layers["postal_polygons"]

    @cached_property
    def by_postcode(self) -> dict[str, list[dict]]:
        return dict(
            grouped((row for row in self.postal if row["cp"] is not None), "cp")
        )

    def usable(self, name: str) -> list[dict]:
        return [row for row in self.layers[name] if row["valid"] and row["polygons"]]

    @cached_property
    def units(self) -> dict[int, dict]:
        return {unit["osm_id"]: unit for unit in self.table("jurisdictions")}

    @cached_property
    def projected_units(self) -> list[dict]:
        zones = []
        for row in self.layers["jurisdiction_shapes"]:
            if unit := self.units.get(row["osm_id"]):
                polygons = (
                    row["polygons"]
                    if row["valid"]
                    else self.jts.polygons(row["figure"].geometry)
                )
                figure = Figure(self.jts.repaired(moved(polygons, project)))
                size = (
                    len(unit["isolabel_ext"]) if is_home(row) and is_home(unit) else 0
                )
                zones.append(
                    unit | {"gid": row["osm_id"], "figure": figure, "home_label": size}
                )
        return zones

    @cached_property
    def register_municipalities(self) -> list[dict]:
        return [zone for zone in self.projected_units if zone["home_label"] > 6]

    @cached_property
    def won(self) -> dict[str, dict]:
        zones = {
            "state": self.usable("states"),
            "municipality": self.usable("municipalities"),
            "register_state": [
                zone for zone in self.projected_units if zone["home_label"] == 6
            ],
            "register_municipality": self.register_municipalities,
        }
        return {level: winners(self.postal, rivals) for level, rivals in zones.items()}

    def official_names(self, postcode: str | None, won: dict | None = None) -> tuple:
        zones = (
            (won or self.won)[level].get(postcode)
            for level in ("state", "municipality")
        )
        return tuple(zone and zone["nomgeo"] for zone in zones)

    def register_names(self, postcode: str | None) -> tuple:
        label, state = pick(
            self.won["register_state"].get(postcode), "isolabel_ext name"
        )
        (municipality,) = pick(self.won["register_municipality"].get(postcode), "name")
        return label, state, None if label in (None, "MX-CMX") else municipality

    def patched(
        self, postcode: str | None, names: tuple, won: dict | None = None
    ) -> tuple:
        zone = (won or self.won)["register_municipality"].get(postcode)
        parent = zone and self.units.get(zone["parent_id"])
        if names[0] is None and is_home(parent):
            return parent["name"], zone["name"], True
        return *names, False

    def final_names(self, postcode: str | None, won: dict | None = None) -> tuple:
        return self.patched(postcode, self.official_names(postcode, won), won)[:2]

    @cached_property
    def touching_pairs(self) -> list[tuple]:
        return [
            (a, b)
            for a, b in combinations(self.postal, 2)
            if a["figure"].meets(b["figure"], 0.1)
        ]

    @cached_property
    def neighbours(self) -> dict[str, set]:
        found = defaultdict(set)
        for a, b in self.touching_pairs:
            if equal_or_null(a["cp"], b["cp"]) is False:
                found[a["cp"]].add(b["cp"])
                found[b["cp"]].add(a["cp"])
        return found

    @cached_property
    def regions(self) -> dict[str, Figure]:
        return {
            postcode: Figure(self.jts.union([row["figure"].geometry for row in rows]))
            for postcode, rows in self.by_postcode.items()
        }

    def audit_geometry_validity(self):
        for name, layer in self.layers.items():
            yield from (
                (name, row["gid"], row["valid"], row["valid"] is False or None)
                for row in layer
            )

    def clean_geometries(self):
        for name in ("postal_polygons", "jurisdiction_shapes"):
            for row in self.layers[name]:
                figure = row["figure"]
                result = (
                    row["valid"],
                    figure.area,
                    *self.jts.parts_and_holes(figure.geometry),
                )
                yield name, row["gid"], *(result if row["geom"] else [None] * 4)

    def reproject_polygon_layers(self):
        for name, srid, move in (
            ("jurisdiction_shapes", 6362, project),
            ("postal_polygons", 4326, unproject),
        ):
            for row in self.layers[name]:
                points = flat(flat(moved(row["polygons"] or [], move)))
                means = [sum(axis) / len(points) for axis in zip(*points)] or [
                    None,
                    None,
                ]
                result = (srid, len(points), *bounds(points), *means)
                yield name, row["gid"], *(result if row["geom"] else [None] * 8)

    def write_postal_geojson(self):
        for row in self.postal:
            geometry = row["figure"].geometry
            box = bounds(flat(flat(moved(self.jts.polygons(geometry), unproject))))
            summary = (
                (*self.jts.parts_and_holes(geometry), *box)
                if row["geom"]
                else [None] * 6
            )
            yield row["gid"], row["cp"], True, *summary

    def name_postcodes_by_boundaries(self):
        return [
            (row["gid"], row["cp"], *self.official_names(row["cp"]))
            for row in self.postal
        ]

    def name_postcodes_by_hierarchy(self):
        return [
            (row["gid"], row["cp"], *self.register_names(row["cp"]))
            for row in self.postal
        ]

    def patch_orphan_polygons(self):
        return [
            (*r[:2], *self.patched(r[1], r[2:]))
            for r in self.name_postcodes_by_boundaries()
        ]

    def name_and_patch_by_hierarchy(self):
        return [
            (*r[:3], *self.patched(r[1], r[3:]))
            for r in self.name_postcodes_by_hierarchy()
        ]

    def compare_naming_methods(self):
        def result(ours: str | None, theirs: str | None) -> str:
            if ours is None:
                return "neither" if theirs is None else "official_only"
            if theirs is None:
                return "hierarchy_only"
            return (
                "same"
                if ours == theirs
                else "spelling" if fold(ours) == fold(theirs) else "different"
            )

        for postcode, rows in self.by_postcode.items():
            ours, theirs = self.register_names(postcode)[1:], self.official_names(
                postcode
            )
            yield postcode, len(rows), *ours, *theirs, *map(result, ours, theirs)

    def state_municipality_mismatches(self):
        for postcode in self.by_postcode:
            state, town = (
                self.won[level].get(postcode) for level in ("state", "municipality")
            )
            if not (state and town):
                problem = (
                    "no_municipality" if state else "no_state" if town else "neither"
                )
            elif equal_or_null(state["cve_ent"], town["cve_ent"]) is False:
                problem = "other_state"
            else:
                continue
            yield postcode, problem, *pick(state, "gid nomgeo"), *pick(
                town, "gid nomgeo"
            )

    def intersect_postal_municipalities(self):
        towns = self.usable("municipalities")
        for row in self.postal:
            for town in (town for town in towns if row["figure"].meets(town["figure"])):
                area = row["figure"].common_area(town["figure"])
                share = area / row["figure"].area
                yield row["gid"], town["gid"], row["cp"], town[
                    "nomgeo"
                ], area, share, area

    def postal_jurisdiction_pairs(self):
        for row in self.postal:
            for unit in (
                u for u in self.projected_units if row["figure"].meets(u["figure"])
            ):
                label = unit["isolabel_ext"]
                level = (
                    label
                    and ("country", "state", "municipality")[
                        (len(label) >= 6) + (len(label) > 6)
                    ]
                )
                parent = pick(self.units.get(unit["parent_id"]), "name")
                covered = unit["figure"].geometry.covers(row["figure"].geometry)
                yield (
                    row["gid"],
                    unit["gid"],
                    row["cp"],
                    label,
                    unit["name"],
                    level,
                    *parent,
                    covered,
                )

    def overlapping_postal_polygons(self):
        for a, b in self.touching_pairs:
            if (area := a["figure"].common_area(b["figure"])) > 0.1:
                share = area / min(a["figure"].area, b["figure"].area)
                yield (
                    a["gid"],
                    b["gid"],
                    a["cp"],
                    b["cp"],
                    equal_or_null(a["cp"], b["cp"]),
                    area,
                    share,
                )

    def postal_coverage_by_municipality(self):
        for town in self.usable("municipalities"):
            whole = town["figure"]
            inside = [
                p["figure"].geometry
                for p in self.postal
                if whole.common_area(p["figure"]) > 0.1
            ]
            covered = (
                whole.common_area(Figure(self.jts.union(inside))) if inside else 0.0
            )
            yield (
                town["gid"],
                town["nomgeo"],
                whole.area,
                len(inside),
                covered,
                covered / whole.area,
            )

    def dissolve_postcodes(self):
        for postcode, region in self.regions.items():
            centre = region.geometry.getCentroid()
            position = (
                (None, None) if region.is_empty else (centre.getX(), centre.getY())
            )
            yield postcode, len(
                self.by_postcode[postcode]
            ), region.area, *position, region.area

    def contiguous_postal_regions(self):
        for postcode in self.by_postcode:
            region = hops_from(postcode, self.neighbours)
            yield postcode, min(region), len(region), len(
                self.neighbours.get(postcode, ())
            )

    def spread_states_to_orphan_polygons(self):
        for postcode in self.by_postcode:
            if self.final_names(postcode)[0] is None:
                reached = hops_from(postcode, self.neighbours).items()
                offers = [
                    (hops, donor, self.final_names(donor)[0]) for donor, hops in reached
                ]
                yield postcode, *min(
                    (o for o in offers if o[2] is not None), default=[None] * 3
                )

    def boundary_source_agreement(self):
        for town in self.usable("municipalities"):
            own, scores = town["figure"], []
            for zone in self.register_municipalities:
                if (area := own.common_area(zone["figure"])) > 0.1:
                    scores.append(
                        (area / (own.area + zone["figure"].area - area), zone)
                    )
            match = [None] * 4
            if scores:
                highest = max(score for score, _ in scores)
                score, zone = next(pair for pair in scores if pair[0] >= highest - 1e-9)
                same_name = equal_or_null(fold(town["nomgeo"]), fold(zone["name"]))
                match = [zone["gid"], zone["name"], score, same_name]
            yield town["gid"], town["nomgeo"], *match
