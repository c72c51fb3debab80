"""Generic, dataset-agnostic DataFrame transformations."""
