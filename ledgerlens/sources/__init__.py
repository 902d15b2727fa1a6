"""Readers and writers for ledger tables."""

from ledgerlens.sources.tables import (
    conform,
    normalize_columns,
    read_accounts,
    read_ledger_raw,
    read_month_factors,
    read_signal_exports,
    read_spend_targets,
    read_table,
    table_path,
)
from ledgerlens.sources.stage import decode_stage, write_stage

__all__ = [
    "conform",
    "decode_stage",
    "normalize_columns",
    "read_accounts",
    "read_ledger_raw",
    "read_month_factors",
    "read_signal_exports",
    "read_spend_targets",
    "read_table",
    "table_path",
    "write_stage",
]
