"""Schemas and readers for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, IntegralType, StructField

from ridemix.sources.versioned import VersionedTable

PICKUP_COLUMN = "tpep_pickup_datetime"
DROPOFF_COLUMN = "tpep_dropoff_datetime"

# The 18 trip columns and their types, in storage order.
TRIP_COLUMNS = {
    "vendorid": "bigint",
    PICKUP_COLUMN: "timestamp_ntz",
    DROPOFF_COLUMN: "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Columns required by every share report.
SHARE_COLUMNS = (PICKUP_COLUMN, "passenger_count", "total_amount")

# Natural key of a ride. Re-sent records and refunds have the same key as the original.
RIDE_KEY_COLUMNS = (
    "vendorid",
    PICKUP_COLUMN,
    DROPOFF_COLUMN,
    "pulocationid",
    "dolocationid",
)

TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_COLUMNS.items()
)
SCHEMAS = {
    "trips": f"{TRIP_SCHEMA}, loaded_at timestamp_ntz",
    "trip_lines": "file_id bigint, file_name string, line_no bigint, line_text string",
    "trip_feed": (
        "message_id bigint, sent_at timestamp_ntz, trip_id bigint, revision int, voided boolean, "
        f"{PICKUP_COLUMN} timestamp_ntz, passenger_count int, total_amount double, pulocationid bigint"
    ),
    "zones": "locationid bigint, borough string, zone_name string, service_zone string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet or the current snapshot of a :class:`VersionedTable`."""
    table = VersionedTable(spark, path)
    if table.is_log:
        raise ValueError(
            f"{path} holds outdated rows too; use current-trips or issued-trips"
        )
    return table.read() if table.exists else spark.read.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read standard CSV files, quoted or unquoted, that share the same header.

    Columns of ``schema`` present in the header are cast to their declared types, and unparseable
    values become null. Without a schema, Spark infers all column types at the cost of a second
    scan. Files with mismatched headers are rejected; use ``deliveries`` for those. Files missing
    any of the schema's ``required`` columns are also rejected.
    """
    df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, inferSchema=schema is None
    )
    if schema is None:
        return df
    columns = {name.lower() for name in df.columns}
    if missing := [name for name in required if name not in columns]:
        raise ValueError(
            f"{path} is no CSV with a header that names {', '.join(missing)}"
        )
    return df.select(
        *(
            _cast_field(field)
            for field in DataType.fromDDL(schema)
            if field.name in columns
        )
    )


def _cast_field(field: StructField) -> Column:
    """Cast to the field's type, via decimal for integers since exports often write 2 as ``2.0``."""
    value = col(field.name)
    if isinstance(field.dataType, IntegralType):
        decimal_value = value.try_cast("decimal(38,18)")
        value = when(decimal_value % 1 == 0, decimal_value)
    return value.try_cast(field.dataType).alias(field.name)
