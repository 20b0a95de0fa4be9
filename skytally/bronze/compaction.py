"""Small-file compaction for the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.bronze.audit import summarize_sort_order, summarize_storage
from skytally.sources.month_table import MONTH, MonthTable
from skytally.sources.tables import create_small_df


def compact(table: MonthTable) -> DataFrame:
    """Compact each month partition into a few sorted files and report storage metrics before and after.

    Returns one row per month, in which ``rows_before`` must equal ``rows_after`` and ``unordered_rows`` must be 0.
    """
    table.recover()
    stats_before = summarize_storage(table).collect()
    table.compact()
    before_df = create_small_df(
        table.spark,
        stats_before,
        "month_before string, rows_before bigint, files_before bigint",
    )
    return before_df.join(
        summarize_sort_order(table), F.expr(f"month_before <=> {MONTH}"), "full"
    ).selectExpr(
        f"coalesce({MONTH}, month_before) AS {MONTH}",
        "rows_before",
        "rows AS rows_after",
        "first_date",
        "last_date",
        "unordered_rows",
        "files_before",
        "files AS files_after",
    )
