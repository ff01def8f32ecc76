"""Generic DataFrame operators used by the ratecast jobs."""

from ratecast.operators.latest import first_by
from ratecast.operators.asof import asof_join, asof_join_bucketed, asof_join_long, asof_join_many
from ratecast.operators.profile import (approx_quartiles, correlation_matrix, exact_quantiles,
                                        null_profile, summary_stats)
from ratecast.operators.series import (backward_fill, forward_fill, lag_diff, percent_change,
                                       series_extent)

__all__ = ["approx_quartiles", "correlation_matrix", "exact_quantiles", "null_profile", "summary_stats", "first_by", "asof_join", "asof_join_bucketed", "asof_join_long", "asof_join_many", "backward_fill",
           "forward_fill", "lag_diff", "percent_change", "series_extent"]
