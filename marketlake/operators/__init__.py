"""Relational building blocks: cleaning, id rules, the country lookup, ranking and aggregates."""
