"""Read newline-delimited JSON and validate it against a declared schema.

Spark's JSON reader does not apply the rules that ingestion needs: it ignores required fields and
trailing text and accepts an object for a string field, but rejects quoted numbers. Values are
therefore parsed as strings and cast afterwards, entirely within the JVM.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, struct
from pyspark.sql.types import StringType, StructField, StructType

from citymart.functions.casts import safe_cast_sql
from citymart.functions.columns import expand_struct_once, first_matching_reason
from citymart.schemas import required_columns
from citymart.sources.lines import read_lines

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string that starts with { or [, either literal or Unicode-escaped.
_QUOTED_BRACKET_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'


def read_ndjson(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read NDJSON files into a DataFrame with ``path``, ``line``, the schema's columns and ``reason``."""
    return parse_lines(
        read_lines(spark, [paths] if isinstance(paths, str) else paths), schema
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` into the schema's columns and add a rejection ``reason`` for invalid lines.

    ``reason`` is null for a valid line. Otherwise it is the first failed check among ``malformed``
    (not exactly one JSON object), ``bad_type`` and ``missing_<required column>``. Numbers may be
    quoted, unknown fields are ignored, and a duplicate key takes its last value. One level of
    nesting is supported.
    """
    nested_cols = [
        from_json(
            f"record.{field.name}",
            _build_string_schema(field.dataType),
            _STRICT_JSON_OPTIONS,
        ).alias(f"_{field.name}")
        for field in schema
        if isinstance(field.dataType, StructType)
    ]
    decoded_df = _decode_objects(
        lines_df, _build_string_schema(schema), schema.names[0]
    )
    decoded_df = decoded_df.select(
        *lines_df.columns, expand_struct_once(struct("record", *nested_cols))
    )
    typed_df = decoded_df.selectExpr(
        "*", *(f"{_build_cast_expr(field)} AS {field.name}" for field in schema)
    )
    rejection_rules = {
        "malformed": "record IS NULL",
        "bad_type": " OR ".join(map(_build_type_mismatch_expr, schema)),
        **{f"missing_{name}": f"{name} IS NULL" for name in required_columns(schema)},
    }
    return typed_df.withColumn(
        "reason", first_matching_reason(rejection_rules)
    ).selectExpr(*lines_df.columns, *schema.names, "reason")


def explode_top_level_fields(lines_df: DataFrame) -> DataFrame:
    """Explode each line that is a single JSON object into one row per ``field``, with its ``value`` as a string."""
    decoded_df = _decode_objects(lines_df, "map<string, string>", "seal")
    is_last_occurrence = (
        "array_position(reverse(map_keys(record)), entry.key) = size(record) - place"
    )
    entries_expr = f"""if(size(array_distinct(map_keys(record))) = size(record),
                     map_entries(record), filter(map_entries(record), (entry, place) -> {is_last_occurrence}))"""
    return decoded_df.selectExpr(
        *lines_df.columns, f"inline({entries_expr}) AS (field, value)"
    )


def _decode_objects(
    lines_df: DataFrame, object_type: str, sentinel_field: str
) -> DataFrame:
    """Add a ``record`` column with the parsed line, or null if the line is not exactly one JSON object.

    The parser stops after the first value, so the line is wrapped in an array between two sentinels that
    hold its hash. Both sentinels keep their positions only if the line is a single, complete value.
    """
    sentinel_expr = f"""concat('{{"{sentinel_field}":', xxhash64(line), '}}')"""
    wrapped_json = expr(
        f"""concat('{{"items":[', {sentinel_expr}, ',', line, ',', {sentinel_expr}, ']}}')"""
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    parsed_col = from_json(
        wrapped_json, f"items array<{object_type}>, error string", options
    )
    first_hash, last_hash = (
        f"get(items, {index}).{sentinel_field}" for index in (0, 2)
    )
    is_single_object = f"error IS NULL AND size(items) = 3 AND {first_hash} = {last_hash} AND {last_hash} = string(xxhash64(line))"
    decoded_df = lines_df.select("*", expand_struct_once(parsed_col))
    return decoded_df.selectExpr(
        *lines_df.columns, f"if({is_single_object}, get(items, 1), NULL) AS record"
    )


def _build_string_schema(schema: StructType) -> str:
    return "struct<" + ", ".join(f"`{name}`: string" for name in schema.names) + ">"


def _build_cast_expr(field: StructField) -> str:
    raw_value = f"record.{field.name}"
    if not isinstance(field.dataType, StructType):
        return safe_cast_sql(raw_value, field.dataType)
    subfield_exprs = (
        f"{safe_cast_sql(f'_{field.name}.{subfield.name}', subfield.dataType)} AS {subfield.name}"
        for subfield in field.dataType
    )
    return (
        f"if(startswith({raw_value}, '{{'), struct({', '.join(subfield_exprs)}), NULL)"
    )


def _build_type_mismatch_expr(field: StructField) -> str:
    name = field.name
    if field.dataType == StringType():
        return f"(left({name}, 1) IN ('{{', '[') AND NOT {_build_is_quoted_expr(name)})"
    mismatch_conditions = [f"{name} IS NULL"]
    if isinstance(field.dataType, StructType):
        mismatch_conditions += [
            f"_{name}.{subfield} IS NOT NULL AND {name}.{subfield} IS NULL"
            for subfield in field.dataType.names
        ]
        mismatch_conditions.append(_build_is_quoted_expr(name))
    return f"(record.{name} IS NOT NULL AND ({' OR '.join(mismatch_conditions)}))"


def _build_is_quoted_expr(name: str) -> str:
    """Build a SQL predicate that is true if a value starting with a bracket was a JSON string, not an object or array.

    A regex prefilter limits the second parse to the few lines that contain such a string.
    """
    json_type_expr = f"schema_of_variant(from_json(line, '{name} variant').{name})"
    return f"if(line RLIKE r'{_QUOTED_BRACKET_PATTERN}', {json_type_expr} <=> 'STRING', false)"
