"""Reports on traced model calls: structure, cost and load."""
