"""Create small DataFrames from driver-side rows, such as one row per day."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citymart.schemas import to_struct_type


def create_local_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan and avoids starting a Python worker."""
    schema = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
