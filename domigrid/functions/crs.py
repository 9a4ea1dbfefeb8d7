"""CRS transforms and the national Lambert conformal conic projection as column expressions.

The equations follow Snyder, Map Projections: A Working Manual (1987), chapter 15. The three
supported systems share a datum, so converting between the two projected ones only changes the SRID.
"""

import math

from domigrid.functions import double, shapes

WGS84_SRID = 4326
NATIONAL_SRID = 6362
NATIONAL_2008_SRID = 6372
PROJECTED_SRIDS = (NATIONAL_SRID, NATIONAL_2008_SRID)

# The GRS 80 ellipsoid and the projection parameters of both national systems.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (17.5, 29.5)
ORIGIN_LATITUDE = 12.0
CENTRAL_MERIDIAN = -102.0
FALSE_EASTING = 2_500_000.0

# Series for geodetic minus conformal latitude: the coefficients of sin 2x, sin 4x, ... as
# polynomials in the third flattening, starting at degree 1 (Karney, On auxiliary latitudes, 2024).
LATITUDE_SERIES = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)

_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))


def isometric_latitude(latitude: float, eccentricity: float) -> float:
    """Compute the isometric latitude, which is infinite at the poles."""
    sin_lat = math.sin(math.radians(latitude))
    spherical = (
        math.atanh(sin_lat) if abs(sin_lat) < 1 else math.copysign(math.inf, sin_lat)
    )
    return spherical - eccentricity * math.atanh(eccentricity * sin_lat)


def compute_conic_parameters(
    semi_major: float,
    eccentricity: float,
    parallels: tuple[float, float],
    origin_lat: float,
) -> tuple[float, float, float]:
    """Return the cone constant and the projected radii at the equator and latitude of origin."""

    def parallel_radius(latitude: float) -> float:
        angle = math.radians(latitude)
        return (
            semi_major
            * math.cos(angle)
            / math.sqrt(1 - (eccentricity * math.sin(angle)) ** 2)
        )

    south, north = parallels
    psi_south, psi_north, psi_origin = (
        isometric_latitude(lat, eccentricity) for lat in (*parallels, origin_lat)
    )
    log_ratio = math.log(parallel_radius(south) / parallel_radius(north))
    cone_constant = (
        log_ratio / (psi_north - psi_south)
        if south != north
        else math.sin(math.radians(south))
    )
    equator_radius = (
        parallel_radius(south) / cone_constant * math.exp(cone_constant * psi_south)
    )
    return (
        cone_constant,
        equator_radius,
        equator_radius * math.exp(-cone_constant * psi_origin),
    )


_CONE, _EQUATOR_RADIUS, _ORIGIN_RADIUS = map(
    double,
    compute_conic_parameters(
        SEMI_MAJOR_AXIS, _ECCENTRICITY, STANDARD_PARALLELS, ORIGIN_LATITUDE
    ),
)


def _is_projectable(longitude: str, latitude: str) -> str:
    return f"abs({latitude}) < 90 AND abs({longitude}) <= 180"


def _forward(longitude: str, latitude: str) -> str:
    """Return the forward projection as the ``x`` and ``y`` arguments of a ``named_struct``."""
    sin_lat = f"sin(radians({latitude}))"
    eccentricity = double(_ECCENTRICITY)
    isometric_lat = (
        f"atanh({sin_lat}) - {eccentricity} * atanh({eccentricity} * {sin_lat})"
    )
    radius = f"{_EQUATOR_RADIUS} * exp(-{_CONE} * ({isometric_lat}))"
    delta_lon = f"({longitude} - {double(CENTRAL_MERIDIAN)})"
    angle = f"{_CONE} * radians(IF({delta_lon} > 180, {delta_lon} - 360, {delta_lon}))"
    x = f"{double(FALSE_EASTING)} + {radius} * sin({angle})"
    return f"'x', {x}, 'y', {_ORIGIN_RADIUS} - {radius} * cos({angle})"


def project(longitude: str, latitude: str, srid: int = NATIONAL_SRID) -> str:
    """Return the projected point, or null if either coordinate is null or out of range."""
    projected = f"named_struct('srid', {srid}, {_forward(longitude, latitude)})"
    return (
        f"IF({_is_projectable(longitude, latitude)}, {projected}, {shapes.NULL_POINT})"
    )


def project_vertex(vertex: str) -> str:
    """Project a vertex from degrees to metres; return null if it is out of range."""
    x, y = f"{vertex}.x", f"{vertex}.y"
    return f"IF({_is_projectable(x, y)}, named_struct({_forward(x, y)}), NULL)"


def _offset_from_apex(x: str, y: str) -> str:
    return f"{x} - {double(FALSE_EASTING)}, {_ORIGIN_RADIUS} - {y}"


def unproject_longitude(x: str, y: str) -> str:
    """Return the longitude of a projected position, wrapped to [-180, 180]."""
    unwrapped = f"(degrees(atan2({_offset_from_apex(x, y)})) / {_CONE} + {double(CENTRAL_MERIDIAN)})"
    return f"({unwrapped} - 360 * rint({unwrapped} / 360))"


def _conformal_latitude(x: str, y: str) -> str:
    return f"(pi() / 2 - 2 * atan(pow(hypot({_offset_from_apex(x, y)}) / {_EQUATOR_RADIUS}, 1 / {_CONE})))"


def _geodetic_latitude(conformal_lat: str) -> str:
    third_flattening = FLATTENING / (2 - FLATTENING)
    coeffs = [
        sum(c * third_flattening**power for power, c in enumerate(row, 1))
        for row in LATITUDE_SERIES
    ]
    terms = (
        f"{double(coeff)} * sin({2 * k} * {conformal_lat})"
        for k, coeff in enumerate(coeffs, 1)
    )
    return f"degrees({conformal_lat} + {' + '.join(terms)})"


def unproject_latitude(x: str, y: str) -> str:
    """Return the latitude of a projected position."""
    return _geodetic_latitude(_conformal_latitude(x, y))


def _dispatch_by_srid(
    geometry: str, target: int, retagged: str, projected: str, unprojected: str
) -> str:
    if target not in (WGS84_SRID, *PROJECTED_SRIDS):
        raise ValueError(f"Unknown SRID {target}")
    from_geographic, from_projected = (
        (retagged, unprojected) if target == WGS84_SRID else (projected, retagged)
    )
    return f"""CASE WHEN {geometry} IS NULL THEN NULL
        WHEN {geometry}.srid = {WGS84_SRID} THEN {from_geographic}
        WHEN {geometry}.srid IN {PROJECTED_SRIDS} THEN {from_projected}
        ELSE raise_error(concat_ws(' ', 'Unknown SRID', string({geometry}.srid))) END"""


def transform_point(point: str, target: int) -> str:
    """Reproject a point to the target SRID; raise if the source or target SRID is unknown."""
    x, y = f"{point}.x", f"{point}.y"
    geographic_fields = f"'srid', {target}, 'x', {unproject_longitude(x, y)}, 'y', {unproject_latitude(x, y)}"
    retagged = shapes.point(x, y, target)
    return _dispatch_by_srid(
        point,
        target,
        retagged,
        project(x, y, target),
        f"named_struct({geographic_fields})",
    )


def has_unprojectable_vertex(shape: str) -> str:
    """Check whether a WGS 84 shape has a vertex that cannot be projected."""
    all_projectable = (
        f"forall({shapes.vertices(shape)}, _v -> {_is_projectable('_v.x', '_v.y')})"
    )
    return f"({shape}.srid = {WGS84_SRID} AND NOT {all_projectable})"


def transform_shape(shape: str, target: int) -> str:
    """Reproject a shape to the target SRID; return null if any vertex cannot be projected."""

    def build_shape(polygons: str) -> str:
        return (
            f"CAST(struct({target}, {shape}.kind, {polygons}) AS {shapes.SHAPE_TYPE})"
        )

    def project_ring(ring: str, _: str) -> str:
        return f"transform({ring}, _v -> named_struct({_forward('_v.x', '_v.y')}))"

    def unproject_ring(ring: str, _: str) -> str:
        # Lambdas get no subexpression elimination, so compute the conformal latitude separately.
        conformal_lats = (
            f"transform({ring}, _v -> {_conformal_latitude('_v.x', '_v.y')})"
        )
        fields = f"'x', {unproject_longitude('_v.x', '_v.y')}, 'y', {_geodetic_latitude('_angle')}"
        return f"zip_with({ring}, {conformal_lats}, (_v, _angle) -> named_struct({fields}))"

    projected = f"IF({has_unprojectable_vertex(shape)}, NULL, {build_shape(shapes.map_rings(shape, project_ring))})"
    unprojected = build_shape(shapes.map_rings(shape, unproject_ring))
    return _dispatch_by_srid(
        shape, target, build_shape(f"{shape}.polygons"), projected, unprojected
    )
