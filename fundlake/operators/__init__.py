"""Table operators composed from DataFrame primitives."""

from fundlake.operators.relational import (
    conform_schema,
    first_per_key,
    in_period,
    keep_keys,
    union_by_name,
)
from fundlake.operators.reshape import pivot_series, unpivot_series
from fundlake.operators.windows import base_100_index, latest_per_key, ordered_return

__all__ = [
    "base_100_index", "conform_schema", "first_per_key", "in_period",
    "keep_keys", "latest_per_key", "ordered_return", "pivot_series",
    "union_by_name", "unpivot_series",
]
