"""Column expressions shared by batch and streaming jobs."""

from ledgerlens.functions.columns import (
    amount_to_balance_ratio,
    dest_balance_error,
    flag_at,
    is_scorable,
    near_ratio,
    orig_balance_error,
    round_half_up,
    safe_rate,
    txn_key,
)

__all__ = [
    "amount_to_balance_ratio",
    "dest_balance_error",
    "flag_at",
    "is_scorable",
    "near_ratio",
    "orig_balance_error",
    "round_half_up",
    "safe_rate",
    "txn_key",
]
