"""Repair gaps, overlaps and incorrect postcodes in the postal polygon layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import columns, crs, double, named, shapes, text
from domigrid.operators import grid
from domigrid.operators.dissolve import dissolve, erase
from domigrid.operators.layers import measure_area, repair_shapes
from domigrid.operators.relational import filter_without_pushdown, top_n_per_key
from domigrid.operators.skew import lookup_join, many_to_many_join
from domigrid.plans.polygons.neighbours import get_known_postcodes
from domigrid.plans.polygons.upkeep import clean_postal_polygons
from domigrid.plans.product.validation import located_addresses
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

SLIVER_METRES = 5.0
SLIVER_WIDTHS_PER_CELL = 20

PLOT_METRES = 32.0
CLAIM_RADIUS_METRES = 200.0
MIN_CLAIMS = 3


def deduplicate_shapes(polygons: DataFrame) -> DataFrame:
    """Return the lowest ``gid`` and the ``geom`` for each distinct non-empty geometry."""
    non_empty = polygons.filter(shapes.has_polygons("geom")).select("gid", "geom")
    return top_n_per_key(non_empty, [shapes.fingerprint("geom")], ["gid"])


def _buffer_overlap_exprs(segment: str, other: str, width: float) -> dict[str, str]:
    """Return SQL for the start and end fractions of a segment in another's rectangular buffer."""
    dx, dy = (f"({other}.{axis}2 - {other}.{axis}1)" for axis in "xy")
    length, pad = f"hypot({dx}, {dy})", double(width)
    starts, ends = ["0D"], ["1D"]
    for (ux, uy), upper in (((dx, dy), f"{length} + {pad}"), ((f"-{dy}", dx), pad)):
        offset = f"(({segment}.x1 - {other}.x1) * {ux} + ({segment}.y1 - {other}.y1) * {uy}) / {length}"
        delta = f"(({segment}.x2 - {segment}.x1) * {ux} + ({segment}.y2 - {segment}.y1) * {uy}) / {length}"
        # For a parallel segment, an epsilon divisor gives very large limits with the correct signs.
        limits = [
            f"({limit} - {offset}) / IF({delta} = 0, 1e-99, {delta})"
            for limit in (f"-{pad}", upper)
        ]
        starts.append(f"least({', '.join(limits)})")
        ends.append(f"greatest({', '.join(limits)})")
    return {
        f"{segment}_from": f"greatest({', '.join(starts)})",
        f"{segment}_to": f"least({', '.join(ends)})",
    }


def build_sliver_fills(polygons: DataFrame, width: float) -> DataFrame:
    """Build strips filling gaps up to ``width`` between each polygon and higher-``gid`` polygons."""
    segments = (
        grid.explode_segments(polygons)
        .filter("x1 <> x2 OR y1 <> y2")
        .groupBy(*grid.SEGMENT_COLUMNS)
    )
    unshared = segments.agg(*named(gid="min(gid)", n_sides="count(*)")).filter(
        "n_sides = 1"
    )
    cell_size = SLIVER_WIDTHS_PER_CELL * width
    edge_struct = "struct(gid, x1, y1, x2, y2)"
    left_edges = grid.explode_segment_cells(unshared, cell_size, 2 * width).selectExpr(
        *grid.CELL_COLUMNS, f"{edge_struct} AS a"
    )
    right_edges = grid.explode_segment_cells(unshared, cell_size).selectExpr(
        *grid.CELL_COLUMNS, f"{edge_struct} AS b"
    )
    edge_pairs = (
        many_to_many_join(left_edges, right_edges, grid.CELL_COLUMNS, "a")
        .filter("a.gid < b.gid")
        .select("a", "b")
        .distinct()
        .withColumns(
            columns(
                **_buffer_overlap_exprs("a", "b", width),
                **_buffer_overlap_exprs("b", "a", width),
            )
        )
    )
    a_from, a_to, b_from, b_to = (
        tuple(
            f"{edge}.{axis}1 + {edge}_{end} * ({edge}.{axis}2 - {edge}.{axis}1)"
            for axis in "xy"
        )
        for edge in "ab"
        for end in ("from", "to")
    )
    # Build both vertex orders so the rings cover the gap regardless of segment direction.
    rings = (
        shapes.make_polygon(a_from, a_to, *ends)
        for ends in ((b_from, b_to), (b_to, b_from))
    )
    fill_geoms = ", ".join(
        shapes.multipolygon(ring, crs.NATIONAL_SRID) for ring in rings
    )
    strips = filter_without_pushdown(edge_pairs, "a_from < a_to AND b_from < b_to")
    strips = strips.selectExpr("a.gid", f"explode(array({fill_geoms})) AS geom")
    return dissolve(checkpoint(repair_shapes(strips)), ["gid"])


def clean_coverage(polygons: DataFrame, width: float) -> DataFrame:
    """Fill sliver gaps and remove overlaps between already repaired polygons.

    In an overlap, original area takes priority over sliver fill, then the lowest ``gid`` wins, so
    every address that was inside a polygon keeps its postcode. Fully covered polygons are dropped.
    """
    originals = checkpoint(deduplicate_shapes(polygons))
    candidates = [
        layer.selectExpr(f"struct({tier} AS tier, gid) AS claim", "geom")
        for tier, layer in enumerate((originals, build_sliver_fills(originals, width)))
    ]
    candidates = checkpoint(candidates[0].union(candidates[1]))
    disjoint = erase(
        candidates,
        candidates.withColumnRenamed("claim", "rival"),
        where="rival < claim",
    )
    return dissolve(checkpoint(disjoint.select("claim.gid", "geom")), ["gid"])


def close_postal_slivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    width: float = SLIVER_METRES,
) -> DataFrame:
    """Write the postal polygons as a coverage with no overlaps and no gaps under ``width`` metres.

    Returns every polygon with its area before and after, and its new geometry as WKT.
    """
    polygons = checkpoint(clean_postal_polygons(Inputs(spark, data_dir)))
    original_areas = (
        measure_area(polygons, "area_before_m2").select("*", "geom.srid").drop("geom")
    )
    geom_or_empty = (
        f"coalesce(geom, {shapes.multipolygon(shapes.EMPTY_POLYGONS, 'srid')}) AS geom"
    )
    coverage = original_areas.join(clean_coverage(polygons, width), "gid", "left")
    coverage = coverage.selectExpr("gid", "cp", "area_before_m2", geom_or_empty)
    stored = Warehouse(spark, out_dir).table("postal_coverage").replace(coverage)
    geometry_cols = named(area_m2=shapes.area("geom"), wkt=shapes.to_wkt("geom"))
    return stored.select("gid", "cp", "area_before_m2", *geometry_cols)


def infer_postcode_areas(
    addresses: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Assign grid cells to their highest-weighted postcode and dissolve them by postcode.

    Each address (``cp``, ``geom``) weights the cells within ``radius`` by inverse squared distance.
    """
    cell_counts = (
        grid.with_cell(addresses, cell_size, "geom.x", "geom.y")
        .groupBy("cp", *grid.CELL_COLUMNS)
        .count()
    )
    cell_counts = cell_counts.withColumnsRenamed({"cell_x": "x", "cell_y": "y"})
    distance_sq = "(pow(cell_x - x, 2) + pow(cell_y - y, 2))"
    radius_cells = radius // cell_size
    votes = grid.explode_radius_cells(cell_counts, radius_cells, 1).filter(
        f"{distance_sq} <= {double(radius_cells**2)}"
    )
    # Integer weights make the sum independent of row order, so ties are deterministic.
    total_weight = named(pull=f"sum(floor(1e6 * count / (1 + {distance_sq})))")
    assigned_cells = top_n_per_key(
        votes.groupBy(*grid.CELL_COLUMNS, "cp").agg(*total_weight),
        grid.CELL_COLUMNS,
        ["pull DESC", "cp"],
    )

    run_id = (
        "cell_x - row_number() OVER (PARTITION BY cp, cell_y ORDER BY cell_x) AS run"
    )
    runs = assigned_cells.selectExpr("*", run_id).groupBy("cp", "cell_y", "run")
    bounds = ("min(cell_x)", "cell_y", "(max(cell_x) + 1)", "(cell_y + 1)")
    run_rectangle = shapes.make_rectangle(
        *(f"{bound} * {double(cell_size)}" for bound in bounds)
    )
    strips = runs.agg(
        *named(geom=shapes.multipolygon(run_rectangle, crs.NATIONAL_SRID))
    )
    return dissolve(checkpoint(strips), ["cp"])


def infer_missing_postal_polygons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_claims: int = MIN_CLAIMS,
) -> DataFrame:
    """Infer polygons for valid postcodes that appear in addresses but not in the polygon layer.

    Only addresses outside every polygon are used, and a postcode needs at least ``min_claims`` of
    them, which filters out typos. The results overlap neither each other nor any existing polygon.
    """
    inputs = Inputs(spark, data_dir)

    def find_candidate_addresses() -> DataFrame:
        is_unmatched = (
            f"polygon IS NULL AND geom IS NOT NULL AND {text.is_valid_postcode('cp')}"
        )
        unmatched = filter_without_pushdown(
            located_addresses(inputs), is_unmatched
        ).select("cp", "geom")
        return checkpoint(
            unmatched.join(get_known_postcodes(inputs), "cp", "left_anti")
        )

    candidates, existing = run_in_parallel(
        spark,
        find_candidate_addresses,
        lambda: checkpoint(deduplicate_shapes(clean_postal_polygons(inputs))),
    )
    postcode_counts = candidates.groupBy("cp").agg(F.count("*").alias("n_addresses"))
    postcode_counts = postcode_counts.filter(f"n_addresses >= {min_claims}")
    eligible = lookup_join(candidates, postcode_counts, ["cp"], "inner", ["geom"])
    inferred = infer_postcode_areas(eligible, PLOT_METRES, CLAIM_RADIUS_METRES)
    trimmed = erase(checkpoint(inferred), existing).filter(shapes.has_polygons("geom"))
    stored = (
        Warehouse(spark, out_dir)
        .table("inferred_polygons")
        .replace(postcode_counts.join(trimmed, "cp"))
    )
    geometry_cols = named(area_m2=shapes.area("geom"), wkt=shapes.to_wkt("geom"))
    return stored.select("cp", "n_addresses", *geometry_cols)


def suggest_polygon_postcodes(
    spark: SparkSession, data_dir: str, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """Find polygons whose postcode is missing, malformed or contradicted by most of their addresses.

    Validation treats the polygon as authoritative, so one wrong postcode overwrites that of every
    address inside it. A suggested postcode must be shared by at least ``min_claims`` addresses and
    by more than half of the polygon's addresses that have a valid postcode.
    """
    valid_addresses = located_addresses(Inputs(spark, data_dir)).filter(
        text.is_valid_postcode("cp")
    )
    counts_by_polygon = (
        valid_addresses.groupBy("polygon", "cp").count().groupBy("polygon")
    )
    suggestions = counts_by_polygon.agg(
        *named(
            suggested_cp="max_by(cp, count)",
            n_agreeing="max(count)",
            n_claims="sum(count)",
        )
    )
    has_majority = f"n_agreeing >= {min_claims} AND 2 * n_agreeing > n_claims"
    is_mismatch = "polygon IS NOT NULL AND polygon.cp IS DISTINCT FROM suggested_cp"
    problem = f"""CASE WHEN polygon.cp IS NULL THEN 'missing'
        WHEN {text.is_valid_postcode("polygon.cp")} THEN 'outvoted' ELSE 'malformed' END"""
    return filter_without_pushdown(
        suggestions, f"{has_majority} AND {is_mismatch}"
    ).selectExpr(
        "polygon.gid AS polygon_gid",
        "polygon.cp",
        f"{problem} AS problem",
        "* EXCEPT (polygon)",
    )
