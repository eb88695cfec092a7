"""DataFrame-to-DataFrame operators: validation, rollups, merges, reports and models."""
