"""Reusable DataFrame operators: column shaping, row generation, ordering, joins and statistics."""
