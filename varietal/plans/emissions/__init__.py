"""Vehicle emission estimates and storage of the latest record per customer."""
