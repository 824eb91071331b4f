"""Operators: cleaning, checks, enrichment, joins, KPIs, metrics and reports.

Each operator takes and returns DataFrames and adds no action of its own,
so a chain of them is one lazy plan.
"""
