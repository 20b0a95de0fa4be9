"""Data quality reports on the typed records."""

from skytally.plans.quality.columns import column_profile, publisher_field_audit
from skytally.plans.quality.corrections import correction_impact
from skytally.plans.quality.coverage import (
    day_gaps,
    holiday_coverage,
    misfiled_rows,
    month_distribution,
    monthly_quality_gates,
    scope_coverage,
)
from skytally.plans.quality.distributions import (
    delay_label_distribution,
    holiday_flight_dates,
    top_origins,
)
from skytally.plans.quality.records import (
    lookup_orphans,
    record_rule_violations,
    repeated_flight_keys,
    reported_delay_audit,
)

__all__ = [
    "column_profile",
    "correction_impact",
    "day_gaps",
    "delay_label_distribution",
    "holiday_coverage",
    "holiday_flight_dates",
    "lookup_orphans",
    "misfiled_rows",
    "month_distribution",
    "monthly_quality_gates",
    "publisher_field_audit",
    "record_rule_violations",
    "repeated_flight_keys",
    "reported_delay_audit",
    "scope_coverage",
    "top_origins",
]
