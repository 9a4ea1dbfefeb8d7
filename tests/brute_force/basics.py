"""Pure-Python helpers for tables (lists of dicts), text normalization and map projection."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq

from tests.support.jts import Jts

_E = math.sqrt(2 / 298.257222101 - 1 / 298.257222101**2)


def _t(latitude: float) -> float:
    angle = math.radians(latitude)
    ellipsoid_factor = (1 - _E * math.sin(angle)) / (1 + _E * math.sin(angle))
    return math.tan(math.pi / 4 - angle / 2) / ellipsoid_factor ** (_E / 2)


def _m(latitude: float) -> float:
    angle = math.radians(latitude)
    return math.cos(angle) / math.sqrt(1 - (_E * math.sin(angle)) ** 2)


_N = math.log(_m(17.5) / _m(29.5)) / math.log(_t(17.5) / _t(29.5))
_SCALE = 6378137 * _m(17.5) / (_N * _t(17.5) ** _N)
_ORIGIN = _SCALE * _t(12) ** _N


def project(
    longitude: float | None, latitude: float | None
) -> tuple[float, float] | None:
    if (
        longitude is None
        or latitude is None
        or abs(latitude) >= 90
        or abs(longitude) > 180
    ):
        return None
    radius = _SCALE * _t(latitude) ** _N
    angle = _N * math.radians(math.remainder(longitude + 102, 360))
    return 2_500_000 + radius * math.sin(angle), _ORIGIN - radius * math.cos(angle)


def unproject(x: float, y: float) -> tuple[float, float]:
    """Convert projected x, y to (longitude, latitude), using fixed-point iteration for latitude."""
    t = (math.hypot(x - 2_500_000, _ORIGIN - y) / _SCALE) ** (1 / _N)
    angle = 0.0
    for _ in range(10):
        ellipsoid_factor = (1 - _E * math.sin(angle)) / (1 + _E * math.sin(angle))
        angle = math.pi / 2 - 2 * math.atan(t * ellipsoid_factor ** (_E / 2))
    return math.degrees(
        math.atan2(x - 2_500_000, _ORIGIN - y)
    ) / _N - 102, math.degrees(angle)


def latitude_longitude(position: tuple | None) -> tuple:
    return unproject(*position)[::-1] if position else (None, None)


def fold(text: str | None) -> str | None:
    if text is None:
        return None
    base_chars = (
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)
    )
    return re.sub(r"\s+", " ", "".join(base_chars).upper(), flags=re.ASCII).strip(" ")


def equal_or_null(one, other) -> bool | None:
    return None if one is None or other is None else one == other


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def is_zero(postcode: str | None) -> bool:
    return bool(postcode) and not postcode.strip("0")


def is_sound(postcode: str | None) -> bool:
    return bool(re.fullmatch("[0-9]{5}|[0-9]{7}", postcode or "")) and not is_zero(
        postcode
    )


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def group_by(items, key) -> defaultdict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item) if callable(key) else item[key]].append(item)
    return groups


def select_fields(row: dict | None, names: str) -> tuple:
    return tuple(row.get(name) if row else None for name in names.split())


def signed_area(ring: list[tuple]) -> float:
    (x0, y0), edges = ring[0], zip(ring, ring[1:])
    return (
        sum(
            (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
            for (ax, ay), (bx, by) in edges
        )
        / 2
    )


def length(paths: list[list[tuple]]) -> float:
    return math.fsum(math.dist(a, b) for path in paths for a, b in zip(path, path[1:]))


def bounds(points: list[tuple]) -> tuple:
    if not points:
        return (None,) * 4
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def flat(lists) -> list:
    return [item for items in lists for item in items]


class Tables:
    def __init__(self, data_dir: str, jts: Jts):
        self.jts = jts
        self.table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
