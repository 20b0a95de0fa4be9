"""End-to-end bronze jobs over the input tables. Output is written to the shared work directory."""

from skytally.plans.bronze.loads import (
    bronze_append_months,
    bronze_build,
    bronze_reconcile,
    bronze_reload_resent,
    bronze_run,
    month_file_load,
    snapshot_row_audit,
    wide_drop_build,
)
from skytally.plans.bronze.rows import (
    bronze_derive,
    bronze_global_order,
    bronze_keep_latest,
    market_scope_build,
    wide_to_bronze,
)
from skytally.plans.bronze.stored import (
    bronze_merge_corrections,
    bronze_overview,
    bronze_profile,
    bronze_read_months,
    bronze_validate,
)

__all__ = [
    "bronze_append_months",
    "bronze_build",
    "bronze_derive",
    "bronze_global_order",
    "bronze_keep_latest",
    "bronze_merge_corrections",
    "bronze_overview",
    "bronze_profile",
    "bronze_read_months",
    "bronze_reconcile",
    "bronze_reload_resent",
    "bronze_run",
    "bronze_validate",
    "market_scope_build",
    "month_file_load",
    "snapshot_row_audit",
    "wide_drop_build",
    "wide_to_bronze",
]
