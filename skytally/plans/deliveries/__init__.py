"""Pre-ingestion checks on the delivered CSV files."""

from skytally.plans.deliveries.files import drop_manifest, drop_preflight, header_drift
from skytally.plans.deliveries.lines import (
    column_type_drift,
    file_retention,
    malformed_line_quarantine,
    resent_file_diff,
)

__all__ = [
    "column_type_drift",
    "drop_manifest",
    "drop_preflight",
    "file_retention",
    "header_drift",
    "malformed_line_quarantine",
    "resent_file_diff",
]
