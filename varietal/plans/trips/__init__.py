"""Ride-hailing trip pipeline: zone enrichment, data quality audit and business reports."""
