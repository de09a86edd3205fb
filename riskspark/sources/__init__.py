"""Sources: the stored tables and raw CSV export lines."""

from riskspark.sources.csv_exports import (
    scan_csv_lines,
    tokenized_lines,
    typed_transactions,
    validate_csv_lines,
)
from riskspark.sources.tables import (
    read_csv_lines,
    read_risk_runs,
    read_table,
    read_transactions,
    table_location,
)

__all__ = [
    "read_csv_lines",
    "read_risk_runs",
    "read_table",
    "read_transactions",
    "scan_csv_lines",
    "table_location",
    "tokenized_lines",
    "typed_transactions",
    "validate_csv_lines",
]
