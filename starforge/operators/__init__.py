"""Reusable DataFrame operators: conforming, dimensional joins, ranking, series windows, checks
and keyed tables."""
