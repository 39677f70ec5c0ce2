"""Parse entire CSV files stored in a DataFrame column, as written by an upload service.

Fields are comma-separated and records end with LF or CRLF. A field that starts with a quote extends to
its closing quote and may contain commas, line breaks and doubled quotes; everything else is literal text.
A leading byte-order mark and empty lines are skipped, and whitespace is not trimmed. Each file has its own
header, which Spark's CSV reader cannot handle in a single scan, so records are parsed with regular expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    is_valid_utf8,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from citymart.functions.columns import expand_struct_once, first_matching_reason

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:{_QUOTED}|(?!")){_UNQUOTED}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BALANCED_QUOTES_PATTERN = rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"


def has_balanced_quotes(text: Column) -> Column:
    return text.rlike(_BALANCED_QUOTES_PATTERN)


def raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(lit(","), record), lit(rf"\G,({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, r'\A"((?:[^"]++|"")*+)"', 1)
    suffix = substr(field, length(quoted_text) + 3)
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def parse_csv_files(
    files_df: DataFrame, columns: Sequence[str], content_col: str = "content"
) -> DataFrame:
    """Parse each file, adding ``records`` (an array of structs of ``columns``) and ``fault``.

    ``fault`` is null for a valid file. Otherwise it is the first match among ``empty`` (no header),
    ``malformed`` (an unclosed quote, or a record with more fields than the header) and ``missing_column``,
    and ``records`` is null. Columns are resolved by name, using the first occurrence of a duplicate name.
    Short records are padded with nulls.
    """
    text = regexp_replace(content_col, r"\A\x{FEFF}", "")
    lines = F.filter(
        regexp_extract_all(text, lit(rf"\G({_RECORD})(?:\r?\n|\z)"), 1),
        lambda line: line != "",
    )
    rows = transform(lines, raw_fields)
    parsed_df = files_df.select(
        "*",
        expand_struct_once(
            struct(rows.alias("_rows"), has_balanced_quotes(text).alias("_closed"))
        ),
    )
    header = transform(get("_rows", 0), unquote)
    with_positions_df = parsed_df.withColumn(
        "_places",
        struct(*(array_position(header, name).alias(name) for name in columns)),
    )
    positions = {name: col("_places")[name].cast("int") for name in columns}
    fault = first_matching_reason(
        {
            "empty": col("_closed") & (size("_rows") == 0),
            "malformed": ~col("_closed")
            | exists("_rows", lambda row: size(row) > size(get("_rows", 0))),
            "missing_column": array_contains(array(*positions.values()), 0),
        }
    )
    records = transform(
        F.slice("_rows", 2, size("_rows")),
        lambda row: struct(
            *(
                unquote(get(row, position - 1)).alias(name)
                for name, position in positions.items()
            )
        ),
    )
    validated_df = with_positions_df.withColumn("fault", fault)
    return validated_df.select(
        *files_df.columns,
        "fault",
        when(col("fault").isNull(), records).alias("records"),
    )


def explode_csv_records(
    files_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode binary ``content`` into one row per record: the ``keep`` columns, ``columns`` as strings, and ``fault``.

    Empty or missing fields are null, and a record with more fields than its header is ``malformed``. An unreadable
    file yields one row with ``bad_encoding`` (invalid UTF-8) or a fault from :func:`parse_csv_files`. Fields are
    parsed only after the file has been exploded into records, which suits large files.
    """
    raw_text = col("content").cast("string")
    text = regexp_replace(raw_text, r"\A\x{FEFF}", "")
    # The trailing quantifier consumes empty lines, so only the first and last matches can be empty.
    lines = array_remove(
        regexp_extract_all(text, lit(rf"\G({_RECORD})(?:(?:\r?\n)++|\z)"), 1), ""
    )
    parse_result = struct(
        lines.alias("_lines"),
        has_balanced_quotes(text).alias("_closed"),
        is_valid_utf8(raw_text).alias("_utf8"),
    )
    parsed_df = files_df.select(*keep, expand_struct_once(parse_result))
    fault = first_matching_reason(
        {
            "bad_encoding": ~col("_utf8"),
            "malformed": ~col("_closed"),
            "empty": size("_lines") == 0,
            "missing_column": array_contains("_places", -1),
        }
    )
    records = when(fault.isNull(), F.slice("_lines", 2, size("_lines"))).otherwise(
        array(lit(""))
    )
    with_layout_df = with_header_layout(parsed_df, get("_lines", 0), columns)
    validated_df = with_layout_df.select(
        *keep, fault.alias("fault"), "_places", "_width", records.alias("_records")
    )
    return bind_fields(
        validated_df.withColumn("_record", explode("_records")).drop("_records"),
        columns,
        keep,
    )


def with_header_layout(
    df: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``_places`` (the index of each of ``columns`` in ``header``, -1 if missing) and ``_width`` (field count)."""
    header_names = transform(raw_fields(header), unquote)
    positions = array(
        *(array_position("_header", name).cast("int") - 1 for name in columns)
    )
    with_header_df = df.select(
        "*", expand_struct_once(struct(header_names.alias("_header")))
    )
    return with_header_df.withColumns({"_places": positions, "_width": size("_header")})


def bind_fields(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Parse each ``_record`` into ``columns``, returning them with the ``keep`` columns and ``fault``.

    Each input row must also have its file's header layout and file-level ``fault``.
    """
    with_fields_df = df.select(
        "*", expand_struct_once(struct(raw_fields(col("_record")).alias("_fields")))
    )
    fields = (
        unquote(get("_fields", col("_places")[index])) for index in range(len(columns))
    )
    return with_fields_df.select(
        *keep,
        *(nullif(field, lit("")).alias(name) for field, name in zip(fields, columns)),
        coalesce("fault", when(size("_fields") > col("_width"), "malformed")).alias(
            "fault"
        ),
    )
