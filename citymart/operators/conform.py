"""Filters and projections that conform source data to its declared schema."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DataType, StringType, StructType

from citymart.functions.casts import safe_cast

# Null markers written by spreadsheets and dataframe libraries. Matched case-sensitively against the whole field.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def filter_by_facets(df: DataFrame, **facets: str) -> DataFrame:
    """Keep rows where each facet column equals the given value. The predicates are pushed down to the scan."""
    for column, value in facets.items():
        df = df.filter(col(column) == value)
    return df


def null_if_missing(text: Column, markers: Collection[str] = MISSING_MARKERS) -> Column:
    return when(~text.isin("", *markers), text)


def apply_null_markers(
    df: DataFrame,
    columns: Sequence[str],
    markers: Collection[str] = MISSING_MARKERS,
    verbatim: Collection[str] = (),
) -> DataFrame:
    """Replace empty strings and ``markers`` in ``columns`` with null. ``verbatim`` columns keep their markers."""
    return df.withColumns(
        {
            name: null_if_missing(col(name), () if name in verbatim else markers)
            for name in columns
        }
    )


def conform_value(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``. ``source_type`` is its current type, or None if the field is missing."""
    if isinstance(target_type, StructType) and isinstance(source_type, StructType):
        fields = [
            conform_value(
                value[field.name],
                _get_field_type(source_type, field.name),
                field.dataType,
            ).alias(field.name)
            for field in target_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if source_type is None or isinstance(target_type, StructType):
        return lit(None).cast(target_type)
    return (
        safe_cast(value, target_type)
        if source_type == StringType()
        else value.try_cast(target_type)
    )


def conform_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by exactly the columns of ``schema``, resolved by name.

    Undeclared columns are dropped. Missing columns and values that cannot be cast become null.
    """
    df_schema = df.schema
    return df.select(
        *keep,
        *(
            conform_value(
                col(field.name), _get_field_type(df_schema, field.name), field.dataType
            ).alias(field.name)
            for field in schema
        ),
    )


def _get_field_type(schema: StructType, name: str) -> DataType | None:
    return schema[name].dataType if name in schema.names else None
