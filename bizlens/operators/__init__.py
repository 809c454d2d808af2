"""Business queries as DataFrame-in, DataFrame-out functions."""
