"""Standardise addresses for a release and detect changes between releases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import columns, crs, double, named, text
from domigrid.operators.relational import top_n_per_key
from domigrid.operators.skew import lookup_join
from domigrid.plans.product.export import PRODUCT_SCHEMA
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.csv_files import read_strict_csv
from domigrid.sources.files import glob_paths
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

MOVE_THRESHOLD_METRES = 1.0
STANDARDIZED_COLUMNS = ("tipovial", "nomvial", "nomasen")


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read a release as CSV if ``path`` is or contains a CSV file, otherwise as Parquet."""
    if path.endswith(".csv") or glob_paths(spark, f"{path}/*.csv"):
        return read_strict_csv(spark, path, PRODUCT_SCHEMA)
    return spark.read.schema(PRODUCT_SCHEMA).parquet(path)


def product_release_changes(
    spark: SparkSession,
    data_dir: str,
    earlier: str | None = None,
    later: str | None = None,
    metres: float = MOVE_THRESHOLD_METRES,
) -> DataFrame:
    """Return the addresses added, removed, moved or assigned a new postcode between two releases.

    ``earlier`` and ``later`` are paths that default to the two product tables in ``data_dir``. An
    address has moved if it shifted by more than ``metres`` or has coordinates in only one release.
    """
    position = f"{crs.project('longitude', 'latitude')} AS at"
    old, new = (
        read_release(spark, path or f"{data_dir}/{table}.parquet")
        .selectExpr("*", position)
        .selectExpr("gid", f"struct(*) AS {alias}")
        for alias, path, table in (
            ("old", earlier, "earlier_product"),
            ("new", later, "later_product"),
        )
    )
    in_both = "old IS NOT NULL AND new IS NOT NULL"
    distance = "hypot(old.at.x - new.at.x, old.at.y - new.at.y)"
    exceeds_threshold = f"{distance} > {double(metres)}"
    change_columns = named(
        change="IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed'))",
        moved=f"{in_both} AND coalesce({exceeds_threshold}, isnull(old.at) <> isnull(new.at))",
        recoded=f"{in_both} AND old.postcode IS DISTINCT FROM new.postcode",
        distance_m=f"IF({exceeds_threshold}, {distance}, NULL)",
        old_postcode="old.postcode",
        new_postcode="new.postcode",
        **{
            name: f"coalesce(new, old).{name}"
            for name in ("estado", "cidade", "via", "hnum")
        },
    )
    diff = old.join(new, "gid", "full").select("gid", *change_columns)
    return diff.filter("change <> 'changed' OR moved OR recoded")


def _spelling_key(column: str) -> str:
    return f"struct(left(cvegeo, 5) AS place, {column} AS raw)"


def _spelling_corrections(addresses: DataFrame, column: str) -> DataFrame:
    """Build a per-municipality lookup from non-standard raw values to their ``_standard`` form."""
    counts = addresses.groupBy(*named(_key=_spelling_key(column))).count()
    cleaned = counts.selectExpr("*", "_key.place", f"{text.tidy('_key.raw')} AS tidy")
    cleaned = checkpoint(
        cleaned.selectExpr(
            "*", f"struct(place, {text.normalise_text('tidy')} AS folded) AS name"
        )
    )
    frequencies = cleaned.groupBy("name", "tidy").agg(*named(n="sum(count)"))
    canonical = top_n_per_key(frequencies, ["name"], ["n DESC", "tidy"]).selectExpr(
        "name", "tidy AS _standard"
    )
    corrections = cleaned.join(canonical, "name").filter(
        "_key.raw IS DISTINCT FROM _standard"
    )
    return corrections.selectExpr("_key", "_standard", "true AS _differs")


def standardise_address_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise name spellings per municipality, parse house numbers and write the result.

    Variants that differ only in case, accents or whitespace are replaced by the most frequent one.
    """
    addresses = Inputs(spark, data_dir).read("address_points")
    lookups = run_in_parallel(
        spark,
        *(partial(_spelling_corrections, addresses, c) for c in STANDARDIZED_COLUMNS),
    )
    df = addresses.selectExpr("*", "false AS respelled")
    for column, corrections in zip(STANDARDIZED_COLUMNS, lookups):
        keyed = df.selectExpr("*", f"{_spelling_key(column)} AS _key")
        updates = {
            column: f"IF(_differs, _standard, {column})",
            "respelled": "respelled OR _differs IS NOT NULL",
        }
        joined = lookup_join(keyed, corrections, ["_key"], "left", ["gid"])
        df = joined.withColumns(columns(**updates)).select(*df.columns)
    suffix = "nullif(regexp_replace(_number, '^[0-9]+[ -]*', ''), '')"
    parsed = (
        df.selectExpr("*", f"{text.normalise_text('numext')} AS _number")
        .selectExpr("*", f"{text.parse_house_number('_number')} AS house_number")
        .selectExpr(
            "* EXCEPT (_number)",
            f"IF(house_number > 0, {suffix}, NULL) AS house_suffix",
        )
    )
    stored = Warehouse(spark, out_dir).table("standard_addresses").replace(parsed)
    return stored.select(
        "gid", *STANDARDIZED_COLUMNS, "respelled", "house_number", "house_suffix"
    )
