"""An independent geometry engine for the tests: the JTS library bundled with Spark."""

import numpy as np

Ring = list[tuple[float, float]]


def polygons_of(shape: dict | None) -> list[list[Ring]] | None:
    """Convert a geometry struct to nested coordinate lists."""
    if shape is None:
        return None
    return [
        [[(v["x"], v["y"]) for v in ring] for ring in p["rings"]]
        for p in shape["polygons"]
    ]


def ring_text(ring: Ring) -> str:
    return f"({', '.join(f'{float(x)!r} {float(y)!r}' for x, y in ring)})"


def crossings(
    rings: list[Ring], x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the points inside the rings (even-odd rule) and on their edges."""
    inside = np.zeros(len(x), bool)
    on_edge = np.zeros(len(x), bool)
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            inside ^= ((ay > y) != (by > y)) & (side * (by - ay) > 0)
            on_edge |= (
                (side == 0) & ((x - ax) * (x - bx) <= 0) & ((y - ay) * (y - by) <= 0)
            )
    return inside, on_edge


class Figure:
    """A JTS geometry with a cached bounding box, which avoids most JVM calls."""

    def __init__(self, geometry):
        self.geometry = geometry
        envelope = geometry.getEnvelopeInternal()
        self.is_empty = envelope.isNull()
        self.area = geometry.getArea()
        self.box = (
            envelope.getMinX(),
            envelope.getMinY(),
            envelope.getMaxX(),
            envelope.getMaxY(),
        )

    def box_near(self, bbox: tuple, margin: float = 0.0) -> bool:
        a, b = self.box, bbox
        gap = max(a[0] - b[2], b[0] - a[2], a[1] - b[3], b[1] - a[3])
        return not self.is_empty and gap <= margin

    def meets(self, other: "Figure", max_distance: float = 0.0) -> bool:
        if other.is_empty or not self.box_near(other.box, max_distance):
            return False
        # The distance check is much faster than the exact intersection and rules out most pairs.
        is_near = self.geometry.isWithinDistance(other.geometry, max_distance or 1.0)
        return is_near and (
            max_distance > 0 or self.geometry.intersects(other.geometry)
        )

    def common_area(self, other: "Figure") -> float:
        return (
            self.geometry.intersection(other.geometry).getArea()
            if self.meets(other)
            else 0.0
        )


class Jts:
    def __init__(self, spark):
        package = spark._jvm.org.locationtech.jts
        self._polygonizer = package.operation.polygonize.Polygonizer
        self._reader = package.io.WKTReader()

    def read(self, wkt: str):
        return self._reader.read(wkt)

    def point(self, x: float, y: float):
        return self.read(f"POINT ({float(x)!r} {float(y)!r})")

    def multipolygon(self, polygons: list[list[Ring]]):
        parts = ", ".join(f"({', '.join(map(ring_text, rings))})" for rings in polygons)
        return self.read(f"MULTIPOLYGON ({parts})" if parts else "MULTIPOLYGON EMPTY")

    def is_valid(self, polygons: list[list[Ring]]) -> bool:
        has_min_vertices = all(len(ring) >= 4 for rings in polygons for ring in rings)
        return has_min_vertices and self.multipolygon(polygons).isValid()

    def union(self, geometries: list):
        merged = self.multipolygon([])
        for geometry in geometries:
            merged = merged.union(geometry)
        return merged

    def repaired(self, polygons: list[list[Ring]]):
        """Build a JTS geometry, repairing it with the even-odd rule if it is invalid."""
        if self.is_valid(polygons):
            return self.multipolygon(polygons)
        rings = [ring for part in polygons for ring in part]
        linework = self.read(f"MULTILINESTRING ({', '.join(map(ring_text, rings))})")
        polygonizer = self._polygonizer()
        polygonizer.add(linework.union())
        interior_faces = []
        for face in polygonizer.getPolygons():
            point = face.getInteriorPoint()
            if crossings(rings, np.array([point.getX()]), np.array([point.getY()]))[0][
                0
            ]:
                interior_faces.append(face)
        return self.union(interior_faces)

    @staticmethod
    def parts_and_holes(geometry) -> tuple[int, int]:
        n_parts = 0 if geometry.isEmpty() else geometry.getNumGeometries()
        return n_parts, sum(
            geometry.getGeometryN(n).getNumInteriorRing() for n in range(n_parts)
        )

    @staticmethod
    def polygons(geometry) -> list[list[Ring]]:
        """Convert a polygonal JTS geometry to nested coordinate lists."""
        if geometry.isEmpty():
            return []
        body = geometry.toText().split(" ", 1)[1].strip("()")
        return [
            [
                [tuple(map(float, v.split())) for v in ring.split(",")]
                for ring in part.split("), (")
            ]
            for part in body.split(")), ((")
        ]
