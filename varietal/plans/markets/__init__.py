"""Analysis of daily market index closes: returns, return distributions and sample means."""
