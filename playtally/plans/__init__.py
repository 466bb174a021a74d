"""Reports, organized by subject area.

In each package, the topic modules contain DataFrame transformations, ``jobs`` reads and publishes
tables on a schedule, ``queries`` runs each report against a data directory, and ``sql`` provides
equivalent DuckDB queries for the tests.
"""
