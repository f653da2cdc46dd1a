"""Table-building plans: cleaning, facts, registry, metrics and reports."""
