"""Record-level checks: validation rule violations, duplicate flights and codes missing from the lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import MINUTES_PER_DAY, flight_date, minute_of_day
from skytally.functions.measures import all_not_null, is_cancelled, is_diverted, is_late
from skytally.operators.totals import aggregate_for_skew_join
from skytally.schema import DELAY_CAUSES, FLIGHT_COLUMNS, FLIGHT_KEY
from skytally.sources.tables import read_table
from skytally.sources.workspace import materialize, new_work_path

AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
CAUSE_SUM_TOLERANCE = 0.5

# An actual time less than this many minutes before schedule is early; otherwise it is a delay into the next day.
MAX_EARLY_MINUTES = 180


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    has_valid_codes = F.col("origin").rlike(AIRPORT_CODE_PATTERN) & F.col("dest").rlike(
        AIRPORT_CODE_PATTERN
    )
    cause_sum = " + ".join(f"coalesce({cause}, 0)" for cause in DELAY_CAUSES)
    return {
        "no_date": flight_date().isNull(),
        "no_airport": ~has_valid_codes.eqNullSafe(True),
        "same_airport": F.expr("origin = dest"),
        "bad_clock": minute_of_day("crs_dep_time").isNull()
        | minute_of_day("crs_arr_time").isNull(),
        "negative_delay": F.expr("dep_delay_new < 0 OR arr_delay_new < 0"),
        "cancelled_but_arrived": is_cancelled() & F.isnotnull("arr_delay_new"),
        "no_outcome": F.isnull("arr_delay_new") & ~is_cancelled() & ~is_diverted(),
        "cause_sum": is_late()
        & (F.expr(f"abs(arr_delay_new - ({cause_sum}))") > CAUSE_SUM_TOLERANCE),
    }


def violates_any_rule() -> Column:
    """Return a non-null boolean column that is true if a record violates any rule."""
    return F.greatest(*get_validation_rules().values())


def violated_rules() -> Column:
    """Return an array column with the names of the rules a record violates."""
    return F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in get_validation_rules().items()
            )
        )
    )


def record_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid record once with all its columns, and return one row per rule violation."""
    flights = read_table(spark, data_dir, "flights")
    invalid_records = flights.where(violates_any_rule()).withColumn(
        "broken_rules", violated_rules()
    )
    quarantined = materialize(
        invalid_records, new_work_path(spark, "quarantined-records")
    )
    return quarantined.select(
        "record_id", F.explode("broken_rules").alias("rule_name"), "source_file"
    )


def reported_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each carrier's reported delays, the source of the delay label, with actual and scheduled times.

    The times have no date, so a delay matches if it is less than a minute from the computed delay, modulo 24 hours.
    A delay of 0 also matches an early actual time. Negative delays never match.
    """
    events = read_table(spark, data_dir, "flights").selectExpr(
        "record_id",
        "op_unique_carrier AS carrier",
        """stack(2, 'departure', crs_dep_time, dep_time, dep_delay_new,
                    'arrival', crs_arr_time, arr_time, arr_delay_new) AS (event, planned, actual, delay)""",
    )
    actual_minute = minute_of_day("int(if(actual BETWEEN 0 AND 2400, actual, NULL))")
    computed_delay = F.col("shown")
    reported_delay = F.col("delay")
    half_day = MINUTES_PER_DAY / 2
    abs_diff = F.abs(
        F.pmod(
            reported_delay % MINUTES_PER_DAY - computed_delay + half_day,
            MINUTES_PER_DAY,
        )
        - half_day
    )
    is_early = computed_delay > MINUTES_PER_DAY - MAX_EARLY_MINUTES
    is_match = ((reported_delay >= 0) & (abs_diff < 1)) | (
        (reported_delay == 0) & is_early
    )
    return (
        events.withColumn(
            "shown", F.pmod(actual_minute - minute_of_day("planned"), MINUTES_PER_DAY)
        )
        .where(all_not_null("shown", "delay"))
        .groupBy("carrier", "event")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(~is_match).alias("mismatches"),
            F.min(F.when(~is_match, F.col("record_id"))).alias("first_record_id"),
        )
    )


def repeated_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys. One variant means exact duplicates; more than one means conflicting records.

    Duplicates are rare, so a first pass over key hashes selects candidates, and only those are compared on all
    columns. Hash collisions only add false positives, which the exact count filters out.
    """
    flights = read_table(spark, data_dir, "flights").where(all_not_null(*FLIGHT_KEY))
    hashed = flights.withColumn("key_hash", F.xxhash64(*FLIGHT_KEY))
    candidates = aggregate_for_skew_join(
        hashed, ["key_hash"], F.count("*").alias("copies")
    ).where("copies > 1")
    variant_counts = (
        hashed.join(candidates, "key_hash", "left_semi")
        .groupBy(*FLIGHT_COLUMNS, "source_file")
        .agg(
            F.count("*").alias("copies"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
        )
    )
    non_key_cols = ", ".join(name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY)
    return (
        variant_counts.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.expr(f"count(DISTINCT struct({non_key_cols})) AS variants"),
            F.count_distinct("source_file").alias("source_files"),
            F.min("first_id").alias("first_record_id"),
            F.max("last_id").alias("last_record_id"),
        )
        .where("copies > 1")
    )


def lookup_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier codes and airport (code, ID) pairs referenced by flights but missing from the lookup tables."""
    references = read_table(spark, data_dir, "flights").selectExpr(
        "record_id",
        """stack(3, 'op_unique_carrier', op_unique_carrier, bigint(NULL),
                    'origin', origin, origin_airport_id,
                    'dest', dest, dest_airport_id) AS (field_name, code, airport_id)""",
    )
    key_counts = references.groupBy("field_name", "code", "airport_id").agg(
        F.count("*").alias("flights"), F.min("record_id").alias("first_record_id")
    )
    carriers = read_table(spark, data_dir, "carriers")
    airports = read_table(spark, data_dir, "airports").selectExpr(
        "airport_code AS code", "airport_id"
    )
    return (
        key_counts.join(
            carriers,
            F.expr("field_name = 'op_unique_carrier' AND code = carrier_code"),
            "left_anti",
        )
        .join(airports, ["code", "airport_id"], "left_anti")
        .select(*key_counts.columns)
    )
