"""A knowledge graph of coffeehouses and breweries: mapping, queries, inference and validation."""
