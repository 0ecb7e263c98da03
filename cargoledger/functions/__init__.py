"""Column-level building blocks (text cleaning, lenient parsing, cent arithmetic)."""

from cargoledger.functions.columns import (  # re-exported for convenience
    blank_to_null,
    cents,
    container_pairs,
    lenient_timestamp,
    loose_job_key,
    month_label,
    month_start,
    normalized_code,
    per_container,
    plain_decimal,
    plain_double,
    round_money,
    split_share,
    split_shares,
    strict_job_key,
    strip,
    sum0,
    truncated_count,
)

__all__ = [
    "blank_to_null",
    "cents",
    "container_pairs",
    "lenient_timestamp",
    "loose_job_key",
    "month_label",
    "month_start",
    "normalized_code",
    "per_container",
    "plain_decimal",
    "plain_double",
    "round_money",
    "split_share",
    "split_shares",
    "strict_job_key",
    "strip",
    "sum0",
    "truncated_count",
]
