"""Text normalisation and join keys for city names and listing titles."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    trim,
    upper,
)


def city_key(city: Column | str = "city") -> Column:
    """Return the mart's city key. It is only upper-cased, so accents, hyphens and padding remain significant."""
    return upper(city).alias("city")


def trimmed_city_key(city: Column | str = "city") -> Column:
    """Return the trimmed, upper-cased city used to match the postal directory, or null if blank."""
    return nullif(trim(upper(city)), lit("")).alias("city")


def coalesce_key(*keys: Column) -> Column:
    """Return the first non-null join key after an outer join."""
    return coalesce(*keys)


def is_blank(text: Column) -> Column:
    """Return true for null, empty and space-only strings."""
    return text.isNull() | (trim(text) == "")


def fold(text: Column | str) -> Column:
    """Normalise text to upper case with no accents and single spaces between words; null if no words remain.

    Spark has no Unicode normalisation, so this uses an Arrow UDF that processes each distinct value once per batch.
    """

    def fold_batch(values: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(values)
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(encoded.dictionary, "NFD"), r"\pM+", ""
        )
        single_spaced = pc.replace_substring_regex(unaccented, r"[^\pL\p{Nd}]+", " ")
        normalized = pc.utf8_trim(single_spaced, " ")
        return pc.if_else(pc.equal(normalized, ""), None, normalized).take(
            encoded.indices
        )

    return arrow_udf(fold_batch, "string")(upper(text))


def word_set(text: Column | str) -> Column:
    """Split text into distinct lower-case alphanumeric tokens."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0))
