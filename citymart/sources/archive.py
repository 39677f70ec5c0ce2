"""Archive source: a directory of named Parquet tables used for reports and replays."""

from pyspark.sql import DataFrame, SparkSession

from citymart import schemas

TABLE_SCHEMAS = {
    "listings": schemas.LISTINGS,
    "listing_snapshots": schemas.LISTING_SNAPSHOTS,
    "listing_exports": schemas.LISTING_EXPORTS,
    "companies": schemas.COMPANIES,
    "company_batches": schemas.COMPANY_STAGING,
    "company_signups": schemas.COMPANY_STAGING,
    "company_records": schemas.COMPANY_RECORDS,
    "company_uploads": schemas.COMPANY_UPLOADS,
    "company_files": schemas.COMPANY_FILES,
    "postal_codes": schemas.POSTAL_CODES,
    "address_register": schemas.ADDRESS_REGISTER,
}

# Session config key that sets the partition count for :func:`read_repartitioned`.
REPARTITION_CONF = "spark.citymart.spreadPartitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it according to :data:`REPARTITION_CONF`, for expensive per-row processing.

    If the config is unset, the table is not repartitioned. Set it when a table has a single row group, which only
    one task can read.
    """
    df = read_table(spark, data_dir, name)
    num_partitions = spark.conf.get(REPARTITION_CONF, None)
    return df.repartition(int(num_partitions)) if num_partitions else df
