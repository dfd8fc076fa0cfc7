"""Data-quality checks that return their violating rows.

* ``core``       - the shared kernels.
* ``rows``       - per-row value rules (nulls, sets, ranges, patterns, pairs).
* ``aggregates`` - uniqueness, proportions and aggregate bounds per group.
* ``reconcile``  - comparisons between two tables.
* ``series``     - ordered, recency, completeness and anomaly checks.
* ``suite``      - many checks over one table in one job, with severities.
* ``declared``   - checks declared as data (name, column, arguments, thresholds) run as a suite.
* ``schema_audit`` - raw JSON records against a declared schema.
"""
