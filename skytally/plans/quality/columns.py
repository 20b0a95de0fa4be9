"""Column-level checks: raw column profiling and validation of the publisher's derived fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import flight_date
from skytally.schema import RAW_FIELDS
from skytally.sources.tables import read_table

# Maps each publisher-derived field to its source column and the SQL expression for its expected value.
PUBLISHER_FIELDS = {
    "quarter": ("real_date", "quarter(real_date)"),
    "dayofweek": ("real_date", "weekday(real_date) + 1"),
    "flightdate": ("real_date", "replace(string(real_date), '-', '')"),
    "depdel15": ("depdelay", "int(depdelay >= 15)"),
    "departuredelaygroups": (
        "depdelay",
        "greatest(-2, least(12, floor(depdelay / 15)))",
    ),
    "arrdel15": ("arrdelay", "int(arrdelay >= 15)"),
    "arrivaldelaygroups": ("arrdelay", "greatest(-2, least(12, floor(arrdelay / 15)))"),
    "distancegroup": ("distance", "least(10, floor(distance / 250)) + 1"),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per source file: null count, exact distinct count, min, max and max string length.

    Columns with compatible types are unpivoted together, so each column is read once and loses no precision.
    """
    flights = read_table(spark, data_dir, "flights")
    type_groups = (("int", "bigint"), ("double",), ("string",))
    value_counts = reduce(
        DataFrame.unionByName, (_value_counts(flights, types) for types in type_groups)
    )
    return value_counts.groupBy("source_file", "column_name").agg(
        F.sum("count").alias("total_rows"),
        F.expr("sum(if(is_null, count, 0)) AS null_rows"),
        F.expr("count_if(NOT is_null) AS distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max("length").alias("max_length"),
    )


def _value_counts(flights: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Count rows by file, column and value for the given types. Grouping by value avoids skew from large files."""
    columns = [field.name.lower() for field in RAW_FIELDS if field.type in types]
    is_string = types == ("string",)
    return (
        flights.unpivot("source_file", columns, "column_name", "value")
        .groupBy("source_file", "column_name", "value")
        .count()
        .selectExpr(
            "source_file",
            "column_name",
            "count",
            "value IS NULL AS is_null",
            "double(NULL) AS number" if is_string else "double(value) AS number",
            "length(value) AS length" if is_string else "int(NULL) AS length",
        )
    )


def publisher_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the publisher's derived date, delay and distance fields against their source columns."""
    audit_structs = []
    for field, (source_col, expected_expr) in PUBLISHER_FIELDS.items():
        is_mismatch = f"{source_col} IS NOT NULL AND NOT ({field} <=> {expected_expr})"
        audit_structs.append(
            f"""struct('{field}' AS field_name, count({source_col}) AS checked, count_if({is_mismatch}) AS mismatches,
                       min(wide_id) FILTER (WHERE {is_mismatch}) AS first_wide_id)"""
        )
    wide_records = read_table(spark, data_dir, "wide_records").withColumn(
        "real_date", flight_date(day="dayofmonth")
    )
    return wide_records.selectExpr(
        f"array({', '.join(audit_structs)}) AS audits"
    ).select(F.inline("audits"))
