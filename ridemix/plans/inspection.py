"""Validation and schema inference reports for CSV files, for review before loading or publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    to_date,
    when,
)

from ridemix.functions.fields import infer_field_type, split_fields
from ridemix.sources.deliveries import (
    REJECT_REASONS,
    validate_lines,
    data_lines,
    get_header_lines,
)
from ridemix.sources.tables import PICKUP_COLUMN, load


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by rejection reason and the date range of its valid lines."""
    is_valid = isnull("reason")
    valid_date = when(is_valid, to_date(PICKUP_COLUMN))
    file_stats = (
        validate_lines(lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            count_if(is_valid).alias("good_lines"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )
    all_files = lines.select("file_id").distinct()
    return all_files.join(file_stats, "file_id", "left").fillna(0)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Lines whose field count differs from the header's are ignored. Fields are aggregated by field
    count and position before the join with the header, so the raw lines are never joined.
    """
    field_keys = ["file_id", "width", "pos"]

    def explode_fields(df: DataFrame, alias: str) -> DataFrame:
        split_df = df.select("file_id", split_fields("line_text").alias("fields"))
        with_width = split_df.withColumn("width", size("fields"))
        return with_width.select(
            "file_id", "width", posexplode("fields").alias("pos", alias)
        )

    field_stats = (
        explode_fields(data_lines(lines), "text")
        .groupBy(*field_keys, infer_field_type("text").alias("type"))
        .count()
        .groupBy(*field_keys)
        .agg(
            array_sort(collect_set("type")).alias("types"),
            F.sum(when(isnotnull("type"), col("count"))).alias("filled_fields"),
            F.sum(when(isnull("type"), col("count"))).alias("empty_fields"),
        )
    )
    common_type = (
        when(size("types") == 1, get("types", 0))
        .when(array_join("types", " ") == "double int", "double")
        .otherwise("string")
    )
    return (
        explode_fields(
            get_header_lines(lines).filter(col("line_text") != ""), "column_name"
        )
        .join(field_stats, field_keys, "left")
        .select(
            "file_id",
            (col("pos") + 1).alias("field_no"),
            "column_name",
            common_type.alias("inferred_type"),
            "filled_fields",
            "empty_fields",
        )
        .fillna(0)
    )


def csv_validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error counts and date range of every delivered file."""
    return validate_files(load(spark, data_dir, "trip_lines"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred column types of every delivered file."""
    return infer_types(load(spark, data_dir, "trip_lines"))
