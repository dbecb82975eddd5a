"""Domain-agnostic DataFrame operators: cleaning, encoding, joins, ranking and metrics."""
