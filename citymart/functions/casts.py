"""Strict string casts that return null unless the input is a valid literal of the target type."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DoubleType, LongType

# Required input format per type. Spark's own cast would also accept '2024-1-2 noon', '1d' or '7\n'.
_LITERAL_PATTERNS = {
    LongType(): r"^ *[+-]?[0-9]+ *\z",
    DoubleType(): r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z",
    DateType(): r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def safe_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null on malformed input, overflow or an invalid date."""
    pattern = _LITERAL_PATTERNS.get(data_type)
    value = text.try_cast(data_type)
    return when(text.rlike(pattern), value) if pattern else value


def safe_cast_sql(text: str, data_type: DataType) -> str:
    """Return :func:`safe_cast` as a SQL string, for expressions generated from a full schema."""
    pattern = _LITERAL_PATTERNS.get(data_type)
    value = f"try_cast({text} AS {data_type.simpleString()})"
    return f"if({text} RLIKE r'{pattern}', {value}, NULL)" if pattern else value
