"""Read GeoJSON features from documents or files, and write newline-delimited GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import crs
from domigrid.operators.notation import geometry_from_geojson
from domigrid.sources.files import list_files
from domigrid.sources.json_ranges import RANGE_BYTES, read_feature_texts
from domigrid.sources.store import StoredTable

_SPARK_METADATA_PATTERN = r"(^|/)(_SUCCESS$|_temporary/|\..*\.crc$)"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def feature_text(properties: list[str], geometry_json: str) -> str:
    """Return SQL that serialises a Feature with the given property columns, including nulls."""
    properties_json = (
        f"to_json(struct({', '.join(properties)}), map('ignoreNullFields', 'false'))"
    )
    geometry = f"coalesce({geometry_json}, 'null')"
    template = '{"type":"Feature","properties":%s,"geometry":%s}'
    return f"format_string('{template}', {properties_json}, {geometry})"


def write_geojson(features: DataFrame, target: StoredTable) -> str:
    """Publish the ``feature`` column as newline-delimited GeoJSON and return the output folder."""
    return target.publish(features.select("feature").write.format("text"))


def with_features(documents: DataFrame, json_col: str) -> DataFrame:
    """Add a ``features`` array, null unless the document is one valid Feature or FeatureCollection.

    Collections are split before their features are parsed, so collection size is not a limit.
    """
    # The parser stops after the first value, so check for trailing text separately.
    parse_expr = (
        f"from_json({json_col}, 'type string, features array<string>', {_STRICT_JSON})"
    )
    document_expr = (
        f"IF(json_array_length('[' || {json_col} || ']') = 1, {parse_expr}, NULL)"
    )
    features_expr = f"""CASE _document.type WHEN 'Feature' THEN array(try_parse_json({json_col}))
        WHEN 'FeatureCollection'
        THEN transform(_document.features, _text -> try_parse_json(coalesce(_text, 'null'))) END"""
    parsed = documents.selectExpr("*", f"{document_expr} AS _document")
    parsed = parsed.selectExpr(*documents.columns, f"{features_expr} AS features")
    return parsed.withColumn(
        "features", F.expr("IF(exists(features, _f -> _f IS NULL), NULL, features)")
    )


def _parse_features(features: DataFrame, *keys: str) -> DataFrame:
    extracted = features.selectExpr(
        *keys,
        "try_variant_get(feature, '$.properties') AS properties",
        "try_variant_get(feature, '$.geometry') AS geometry",
    )
    return geometry_from_geojson(extracted, "geometry", crs.WGS84_SRID).drop("geometry")


def explode_features(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per feature, with its ``feature_no``, variant ``properties`` and ``geom``."""
    features = documents.selectExpr(
        *keys, "posexplode_outer(features) AS (place, feature)"
    )
    return _parse_features(
        features.filter("place IS NOT NULL"), *keys, "place + 1 AS feature_no"
    )


def read_geojson(
    spark: SparkSession, path: str, properties_type: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the typed properties and ``geom`` of every feature in a file or folder.

    Files may contain single-line or multiline features and collections of any size. Any other
    content raises an error. Spark's marker, temporary and checksum files are skipped.
    """
    files = list_files(spark, path).filter(
        f"NOT path RLIKE r'{_SPARK_METADATA_PATTERN}'"
    )
    parsed = read_feature_texts(files, range_bytes).selectExpr(
        "*", "try_parse_json(text) AS parsed"
    )
    error_expr = "raise_error(concat(location, ' holds something that is no Feature: ', left(text, 99)))"
    feature_expr = f"IF(try_variant_get(parsed, '$.type', 'string') = 'Feature', parsed, {error_expr})"
    properties_expr = (
        f"try_variant_get(properties, '$', '{properties_type}') AS properties"
    )
    features = _parse_features(parsed.selectExpr(f"{feature_expr} AS feature"))
    return features.selectExpr(properties_expr, "geom").select("properties.*", "geom")
