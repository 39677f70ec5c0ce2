"""Table schemas. Non-nullable fields are required, which the load jobs enforce."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DS_FIELD = StructField("ds", DateType(), nullable=False)

COORDINATES = StructType(
    [StructField("lon", DoubleType()), StructField("lat", DoubleType())]
)

# Field names come from the export service: column_19 is the country and column_20 is a place label.
LISTINGS = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("name", StringType()),
        StructField("host_id", LongType(), nullable=False),
        StructField("neighbourhood", StringType()),
        StructField("room_type", StringType()),
        StructField("minimum_nights", LongType()),
        StructField("number_of_reviews", LongType()),
        StructField("last_review", DateType()),
        StructField("reviews_per_month", DoubleType()),
        StructField("calculated_host_listings_count", LongType()),
        StructField("availability_365", LongType()),
        StructField("updated_date", DateType()),
        StructField("city", StringType()),
        StructField("column_19", StringType()),
        StructField("coordinates", COORDINATES),
        StructField("column_20", StringType()),
    ]
)

COMPANY_STAGING = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("zip", StringType()),
        StructField("created_at", DateType()),
    ]
)

COMPANIES = StructType([*COMPANY_STAGING, StructField("updated_at", DateType())])

# Columns required in a company file, and the subset that a merge overwrites.
COMPANY_FILE_COLUMNS = tuple(COMPANY_STAGING.names)
COMPANY_DETAIL_COLUMNS = ("address", "city", "zip")

MONITORING = StructType(
    [
        DS_FIELD,
        StructField("city", StringType()),
        StructField("nb_listings", LongType()),
        StructField("nb_customers", LongType()),
    ]
)

RUN_LOG = StructType(
    [
        DS_FIELD,
        StructField("listings_status", StringType()),
        StructField("listings_reason", StringType()),
        StructField("companies_status", StringType()),
        StructField("companies_reason", StringType()),
        StructField("mart_written", BooleanType()),
        StructField("listing_rows", LongType()),
        StructField("company_rows", LongType()),
        StructField("updated_rows", LongType()),
        StructField("mart_rows", LongType()),
    ]
)

LISTING_SNAPSHOTS = StructType([*LISTINGS, DS_FIELD])

LISTING_EXPORTS = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        DS_FIELD,
        StructField("country", StringType()),
        StructField("line", StringType(), nullable=False),
    ]
)

COMPANY_RECORDS = StructType(
    [
        StructField("record_id", LongType(), nullable=False),
        DS_FIELD,
        *(StructField(name, StringType()) for name in COMPANY_FILE_COLUMNS),
    ]
)

COMPANY_UPLOADS = StructType(
    [
        StructField("upload_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("content", StringType(), nullable=False),
    ]
)

COMPANY_FILES = StructType(
    [
        StructField("file_name", StringType(), nullable=False),
        StructField("arrived_at", TimestampNTZType(), nullable=False),
        StructField("header", StringType(), nullable=False),
    ]
)

POSTAL_CODES = StructType(
    [
        StructField("zip", StringType(), nullable=False),
        StructField("city", StringType(), nullable=False),
        StructField("department", StringType()),
        StructField("region", StringType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
    ]
)

ADDRESS_REGISTER = StructType(
    [
        StructField("address_id", LongType(), nullable=False),
        StructField("zip", StringType(), nullable=False),
        StructField("city", StringType(), nullable=False),
        StructField("street", StringType(), nullable=False),
        StructField("number", LongType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
    ]
)


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def required_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


def to_ddl(schema: StructType) -> str:
    """Return the schema as a DDL column list. All columns are nullable, as they are when read from files."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
