"""Charging-station supply against demand, as composable Spark jobs.

The package cleans station inventories, expands them to ports, totals
capacity by county and region, joins supply to vehicle registrations,
scores counties for new fast chargers and ranks stations into shortlists.
Everything is a lazy DataFrame transformation; paths appear only at the
sources and sinks.
"""

__all__ = ["catalog", "functions", "operators", "plans", "sources", "streaming"]
