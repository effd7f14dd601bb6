"""Domain-independent DataFrame utilities for time series, ordering, joins and graphs."""
