"""Validate, repair and simplify polygon layers, using segment self-joins to detect faults.

Each shape gets its own grid, with cells a few edge lengths wide. Segments that share a cell are
tested for intersection, and ring nesting is found by counting the edges east of each ring's first
vertex, all in column expressions. Python kernels process only the shapes that remain undecided,
because rings touch or rounding makes a sign uncertain, and those whose rings must be rebuilt.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import columns, double, named, shapes
from domigrid.kernels import batches
from domigrid.kernels import validity as faults
from domigrid.operators import grid
from domigrid.operators.layers import apply_batch_kernel, repair_shapes
from domigrid.runtime import checkpoint, repartition_by_key

EDGES_ACROSS_CELL = 2
UNDECIDED = len(faults.VALIDITY_ERRORS)

_RING_KEY = ["_shape", "part", "ring"]


def _with_shape_id(layer: DataFrame) -> DataFrame:
    """Add a unique ``_shape`` ID to each row, and checkpoint so that the IDs are stable."""
    return checkpoint(layer.withColumn("_shape", F.monotonically_increasing_id()))


def _explode_rings(keyed_layer: DataFrame, *extra_exprs: str) -> DataFrame:
    parts = keyed_layer.selectExpr(
        "_shape", *extra_exprs, "posexplode(geom.polygons.rings) AS (part, rings)"
    )
    return parts.selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring, points)")


def _explode_segment_cells(keyed_layer: DataFrame) -> DataFrame:
    """Explode each ring's ``n`` edges of non-zero length into one row per cell they cross."""
    perimeter = shapes.length(shapes.rings("geom"))
    mean_edge_length = f"try_divide({perimeter}, {shapes.n_vertices('geom')})"
    rings = _explode_rings(
        keyed_layer,
        f"coalesce(nullif({EDGES_ACROSS_CELL} * {mean_edge_length}, 0), 1) AS side",
    )
    deduped_points = "filter(points, (_v, _n) -> _v <> points[(_n + 1) % size(points)])"
    endpoints = (
        "arrays_zip(corners, slice(corners, 2, size(corners)) || slice(corners, 1, 1))"
    )
    vertices = rings.selectExpr(
        *_RING_KEY, "side", f"explode(array({deduped_points})) AS corners"
    )
    edges = vertices.selectExpr(
        *_RING_KEY,
        "side",
        "size(corners) AS n",
        f"posexplode_outer({endpoints}) AS (nth, edge)",
    ).selectExpr(
        "* EXCEPT (edge)",
        *(f"coalesce(edge.corners.{axis}, 0) AS {axis}1" for axis in "xy"),
        *(f"coalesce(edge.`1`.{axis}, 0) AS {axis}2" for axis in "xy"),
    )
    return grid.explode_segment_cells(edges, "side")


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Return SQL for a point's orientation to an edge: 1 if left, -1 if right, 0 if collinear.

    The result is null when rounding error makes the sign uncertain.
    """
    left = f"({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
    right = f"({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1)"
    error_bound = f"{double(faults.DETERMINANT_ERROR)} * (abs({left}) + abs({right}))"
    return f"""CASE WHEN {x} = {edge}.x2 AND {y} = {edge}.y2 THEN 0
        WHEN abs({left} - {right}) >= {error_bound} THEN int(sign({left} - {right})) END"""


def _find_intersection_faults(segments: DataFrame) -> DataFrame:
    """Return ``fault`` codes flagging invalid or undecided intersections of a shape's edges."""
    bbox_overlap = {
        axis: f"""least(greatest(a.{axis}1, a.{axis}2), greatest(b.{axis}1, b.{axis}2))
            - greatest(least(a.{axis}1, a.{axis}2), least(b.{axis}1, b.{axis}2))"""
        for axis in "xy"
    }
    pairs = segments.alias("a").join(
        segments.alias("b").hint("shuffle_hash"), ["_shape", *grid.CELL_COLUMNS]
    )
    same_ring = "a.part = b.part AND a.ring = b.ring"
    is_ordered = f"a.part < b.part OR a.part = b.part AND a.ring < b.ring OR {same_ring} AND a.nth < b.nth"
    orientations = {
        f"{other}{end}": _orientation_sql(edge, f"{other}.x{end}", f"{other}.y{end}")
        for edge, other in ("ab", "ba")
        for end in "12"
    }
    candidates = pairs.filter(
        f"({is_ordered}) AND {bbox_overlap['x']} >= 0 AND {bbox_overlap['y']} >= 0"
    ).select(
        "_shape",
        *named(
            **orientations,
            overlap=f"greatest({bbox_overlap['x']}, {bbox_overlap['y']})",
            same_ring=same_ring,
            adjacent="b.nth - a.nth IN (1, a.n - 1)",
        ),
    )
    fault = f"""CASE WHEN a1 * a2 > 0 OR b1 * b2 > 0 THEN {faults.SOUND}
        WHEN a1 * a2 * b1 * b2 IS NULL THEN {UNDECIDED}
        WHEN a1 * a2 < 0 AND b1 * b2 < 0 THEN {faults.CROSSING}
        WHEN b1 = 0 AND b2 = 0 AND overlap > 0 THEN {faults.RETRACED}
        WHEN NOT same_ring THEN {UNDECIDED}
        WHEN NOT adjacent THEN {faults.SELF_TOUCH} ELSE {faults.SOUND} END"""
    return candidates.select("_shape", *named(fault=fault))


def _find_nesting_faults(segments: DataFrame) -> DataFrame:
    """Return ``fault`` codes flagging incorrectly nested rings, assuming no rings intersect.

    A hole must lie inside its own shell and no other ring of its part. A shell must not lie inside
    any ring of its part, and no ring may lie in the interior of another part.
    """
    in_start_cell = "cell_y = floor(y1 / side) AND cell_x = floor(x1 / side)"
    ray_origins = segments.filter(f"nth = 0 AND {in_start_cell}").select(
        *_RING_KEY, "cell_y", "x1", "y1"
    )
    straddles_ray = (
        "(e.y1 <= s.y1) <> (e.y2 <= s.y1) AND (e.part <> s.part OR e.ring <> s.ring)"
    )
    crossings = (
        ray_origins.alias("s")
        .join(segments.alias("e"), ["_shape", "cell_y"])
        .filter(straddles_ray)
        .selectExpr(
            "_shape",
            "s.part",
            "s.ring",
            "e.part AS around",
            "e.ring AS wall",
            "e.nth",
            f"({_orientation_sql('e', 's.x1', 's.y1')}) * sign(e.y2 - e.y1) > 0 AS is_east",
        )
        .distinct()
    )
    synthetic_crossings = ray_origins.filter("ring > 0").selectExpr(
        *_RING_KEY, "part", "0", "-1", "true"
    )
    grouped = crossings.union(synthetic_crossings).groupBy(
        *_RING_KEY, "around", F.expr("IF(part = around, wall, -1)")
    )
    fault = f"""CASE WHEN count(is_east) < count(*) THEN {UNDECIDED}
        WHEN count_if(is_east) % 2 = 1 THEN {faults.MISPLACED} ELSE {faults.SOUND} END"""
    return grouped.agg(*named(fault=fault)).select("_shape", "fault")


def _with_fault(layer: DataFrame) -> DataFrame:
    """Add each shape's highest fault code as ``_fault``, or null if it has none."""
    keyed_layer = _with_shape_id(layer)
    segments = _explode_segment_cells(keyed_layer)
    collapsed = segments.filter("n < 3").selectExpr(
        "_shape", f"{faults.COLLAPSED} AS fault"
    )
    multi_ring_segments = _explode_segment_cells(
        keyed_layer.filter(f"size({shapes.rings('geom')}) > 1")
    )
    all_faults = collapsed.union(_find_intersection_faults(segments)).union(
        _find_nesting_faults(multi_ring_segments)
    )
    max_faults = (
        all_faults.groupBy("_shape")
        .agg(*named(_fault="max(fault)"))
        .filter("_fault > 0")
    )
    return keyed_layer.join(checkpoint(max_faults), "_shape", "left").drop("_shape")


def audit_validity(layer: DataFrame) -> DataFrame:
    """Add ``is_valid`` (Simple Features rules; null for null shapes) and a failure ``reason``."""
    checked = _with_fault(layer)
    is_undecided = F.expr(f"_fault <=> {UNDECIDED}")
    decided = checked.filter(~is_undecided).withColumn(
        "reason", F.lit(list(faults.VALIDITY_ERRORS))[F.col("_fault")]
    )
    exact_reason = apply_batch_kernel(batches.fault_batch, "string", "geom.polygons")
    audited = decided.union(
        checked.filter(is_undecided).withColumn("reason", exact_reason)
    ).drop("_fault")
    return audited.withColumns(
        columns(is_valid="IF(geom IS NULL, NULL, reason IS NULL)")
    )


def filter_valid_shapes(layer: DataFrame) -> DataFrame:
    """Keep only rows with a valid, non-empty shape, as a guard before overlay operations."""
    checked = _with_fault(layer.filter(shapes.has_polygons("geom")))
    exact_reason = apply_batch_kernel(batches.fault_batch, "string", "geom.polygons")
    confirmed_valid = checked.filter(f"_fault = {UNDECIDED}").filter(
        exact_reason.isNull()
    )
    return checked.filter("_fault IS NULL").union(confirmed_valid).drop("_fault")


def repair_layer(
    layer: DataFrame, flag: str | None = None, problem: str | None = None
) -> DataFrame:
    """Rebuild each invalid shape as a multipolygon using the even-odd rule.

    A bow-tie becomes two triangles, spikes are removed and a collapsed ring becomes empty. Valid
    and null shapes are unchanged. See ``layers.repair_shapes`` for ``flag`` and ``problem``.
    """
    checked = _with_fault(layer)
    valid = checked.filter("_fault IS NULL")
    if flag:
        valid = valid.withColumn(flag, F.expr("IF(geom IS NULL, NULL, true)"))
    repaired = repair_shapes(checked.filter("_fault IS NOT NULL"), flag, problem)
    return valid.unionByName(repaired, allowMissingColumns=True).drop("_fault")


def simplify_layer(layer: DataFrame, tolerance: float) -> DataFrame:
    """Simplify valid shapes, preserving validity, and add ``max_error`` (at most ``tolerance``).

    Rings are simplified independently and reassembled. The few shapes then flagged by validation
    are simplified again from the original geometry, with all rings together.
    """
    keyed_layer = _with_shape_id(layer)
    result_type = f"struct<polygons:{shapes.POLYGONS_TYPE},max_error:double>"

    def simplify(polygons: str, preserve_topology: bool):
        options = {"tolerance": tolerance, "careful": preserve_topology}
        return apply_batch_kernel(batches.thin_batch, result_type, polygons, **options)

    simplified_ring = simplify(
        "array(named_struct('rings', array(points)))", preserve_topology=False
    )
    rings = repartition_by_key(_explode_rings(keyed_layer), *_RING_KEY).select(
        *_RING_KEY, simplified_ring.alias("thin")
    )
    collect_sorted = "sort_array(collect_list(struct({}, {} AS item))).item".format
    parts = (
        repartition_by_key(rings, "_shape")
        .groupBy("_shape", "part")
        .agg(
            *named(
                rings=collect_sorted("ring", "thin.polygons[0].rings[0]"),
                error="max(thin.max_error)",
            )
        )
    )
    shape_agg = f"struct({collect_sorted('part', 'struct(rings)')} AS polygons, max(error) AS max_error)"
    first_pass = keyed_layer.join(
        parts.groupBy("_shape").agg(*named(_thin=shape_agg)), "_shape", "left"
    )

    def with_simplified_geom(df: DataFrame) -> DataFrame:
        polygons = F.coalesce("_thin.polygons", "geom.polygons")
        return df.withColumn("geom", F.col("geom").withField("polygons", polygons))

    checked = _with_fault(
        with_simplified_geom(first_pass.selectExpr("*", "geom.polygons AS _whole"))
    )
    second_pass = checked.filter("_fault IS NOT NULL").withColumn(
        "_thin", simplify("_whole", preserve_topology=True)
    )
    result = checked.filter("_fault IS NULL").union(with_simplified_geom(second_pass))
    return result.select(
        *layer.columns, *named(max_error="coalesce(_thin.max_error, 0)")
    )
