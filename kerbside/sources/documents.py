"""Parsing helpers for the JSON documents in a feed's ``data`` column.

Malformed input never raises: text that is not exactly one complete JSON value parses as null. Keys are
case-sensitive, and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json

from kerbside.functions.geo import make_point

# Spark's parsers stop after the first value and ignore trailing content. Wrapping the text in an array,
# followed by a sentinel, verifies that it is exactly one value.
_END_SENTINEL = "end of document"
_PARSE_WRAPPED_JSON_SQL = (
    f"""try_parse_json(concat('[', data, ',"{_END_SENTINEL}"]'))"""
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _allow_duplicate_keys(raw: DataFrame) -> None:
    """Allow duplicate keys in this session. They are valid JSON, but the variant parser rejects them by default."""
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would parse a document
    several times. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def with_json_fields(raw: DataFrame, **fields: tuple[str, str]) -> DataFrame:
    """Add ``is_json`` and one column per keyword argument, given as ``name=(path, type)``.

    A value is null if its path is missing or it cannot be cast to that type.
    """
    _allow_duplicate_keys(raw)
    is_json_sql = f"try_variant_get(enclosed, '$[1]', 'string') <=> '{_END_SENTINEL}'"
    field_exprs = [
        f"if({is_json_sql}, try_variant_get(enclosed, '$[0].{path}', '{data_type}'), NULL) AS {name}"
        for name, (path, data_type) in fields.items()
    ]
    parsed = with_column_evaluated_once(
        raw, "enclosed", F.expr(_PARSE_WRAPPED_JSON_SQL)
    )
    return parsed.selectExpr(
        "* EXCEPT (enclosed)", f"{is_json_sql} AS is_json", *field_exprs
    )


def flatten(raw: DataFrame, path: str, output_col: str) -> DataFrame:
    """Explode the JSON array at ``path`` into the variant column ``output_col``, dropping ``data``."""
    parsed = with_json_fields(raw, elements=(path, "array<variant>"))
    return parsed.select(
        *raw.drop("data").columns, explode_once("elements").alias(output_col)
    )


def explode_once(array_col: str) -> Column:
    """Explode an expensive array, evaluating it once. For a bare column, Spark adds a size filter that recomputes it."""
    return F.expr(f"explode(coalesce({array_col}, array()))")


def explode_features(raw: DataFrame) -> DataFrame:
    """Return one row per GeoJSON feature, in the variant column ``feature``."""
    return flatten(raw, "features", "feature")


def with_has_features(raw: DataFrame) -> DataFrame:
    """Add ``has_features``: whether the document is a collection with at least one feature."""
    parsed = with_json_fields(raw, first_feature=("features[0]", "variant"))
    return parsed.selectExpr(*raw.columns, "first_feature IS NOT NULL AS has_features")


def with_first_feature(raw: DataFrame, schema: str) -> DataFrame:
    """Add ``feature``: the document's first feature as a struct whose leaf fields are strings or doubles.

    Documents that match the schema are parsed in one ``from_json`` pass, twice as fast as variant parsing. The rest
    fall back to lenient variant parsing, which accepts quoted numbers and sets only the invalid values to null.
    """
    _allow_duplicate_keys(raw)
    wrapped_json = F.expr("""concat('{"documents":[', data, ',null]}')""")
    typed_json = from_json(
        wrapped_json,
        f"documents array<struct<features: array<{schema}>>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    matches_schema_sql = "typed.misfit IS NULL AND array_size(typed.documents) <=> 2"
    fallback_sql = f"try_variant_get(enclosed, '$[0].features[0]', '{schema.replace('double', 'string')}')"
    feature_sql = f"""CASE
        WHEN {matches_schema_sql} THEN get(get(typed.documents, 0).features, 0)
        WHEN try_variant_get(enclosed, '$[1]', 'string') = '{_END_SENTINEL}' THEN try_cast({fallback_sql} AS {schema})
    END"""
    parsed = with_column_evaluated_once(raw, "typed", typed_json).withColumn(
        "enclosed", F.expr(f"if({matches_schema_sql}, NULL, {_PARSE_WRAPPED_JSON_SQL})")
    )
    return with_column_evaluated_once(parsed, "feature", F.expr(feature_sql)).drop(
        "typed", "enclosed"
    )


def get_variant_string(variant_col: str, path: str) -> Column:
    """Extract the value at ``path`` as a string. Numbers are cast; a missing key or JSON null returns null."""
    return F.expr(f"try_variant_get({variant_col}, '$.{path}', 'string')")


def feature_property(key: str) -> Column:
    """Extract ``properties.<key>`` from the variant column ``feature`` as a string."""
    return get_variant_string("feature", f"properties.{key}")


def with_feature_point(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from the first two coordinates of the variant column ``feature``."""
    # Cast via string so that true and false are not coerced to 1 and 0.
    coordinates_sql = "try_cast(try_variant_get(feature, '$.geometry.coordinates', 'array<string>') AS array<double>)"
    with_coordinates = df.withColumn("coordinates", F.expr(coordinates_sql))
    return with_coordinates.select(
        *df.columns, *make_point("get(coordinates, 0)", "get(coordinates, 1)")
    )
