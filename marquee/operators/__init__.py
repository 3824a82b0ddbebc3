"""Generic DataFrame operators; they know column names, not rentals."""

from marquee.operators.dedup import distinct_rows, latest_by_key, one_per_key
from marquee.operators.keys import add_surrogate_key
from marquee.operators.topk import top_k

__all__ = ["add_surrogate_key", "distinct_rows", "latest_by_key", "one_per_key", "top_k"]
