"""Reusable DataFrame operators: audits, constraint checks, deduplication,
peer fills, running totals, and searches for keys and dependencies."""

from relata.operators.audit import approx_distinct_rows, null_profile, row_audit
from relata.operators.columns import add_columns, drop_columns, update_column
from relata.operators.dedup import keep_first
from relata.operators.fill import fill_from_peers, peer_value_conflicts
from relata.operators.quality import (
    candidate_key_report, dependency_violations, key_violations, length_violations,
    null_counts, orphans,
)
from relata.operators.window import running_total

__all__ = [
    "add_columns", "drop_columns", "update_column",
    "approx_distinct_rows", "null_profile", "row_audit", "keep_first", "fill_from_peers",
    "peer_value_conflicts", "candidate_key_report",
    "dependency_violations", "key_violations", "length_violations", "null_counts", "orphans",
    "running_total",
]
