"""Linear regressions of platform profit on trip length, one per zone-to-zone route."""
