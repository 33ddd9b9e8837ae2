"""DataFrame-to-DataFrame operators reused by the jobs."""

from surveylens.operators.shares import share_within, count_pairs
from surveylens.operators.dedup import latest_per_key, first_received
from surveylens.operators.neighbours import neighbouring_pairs
from surveylens.operators.split import holdout_flag

__all__ = ["share_within", "count_pairs", "latest_per_key", "first_received", "neighbouring_pairs", "holdout_flag"]
