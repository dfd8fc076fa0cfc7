"""vitrine: a PySpark ELT and data-quality library for a museum-collection catalogue.

The library ingests JSON object records fetched from a collection API, keeps the raw
tables fresh, flattens nested records into keyed models, and checks every stage with
declarative data-quality rules.  All heavy work runs as Spark DataFrame plans.

Sub-packages:

* ``functions`` - column expressions (keys, JSON text, dates, URLs, numerics).
* ``sources``   - listing snapshots, API responses, departments, fetching and table sinks.
* ``operators`` - table reshaping, nested flattening, calendars, graphs and sketches.
* ``checks``    - checks that return their violating rows, plus suites and audits.
* ``plans``     - named jobs over a folder of raw tables, one per catalogue task.
* ``streaming`` - Structured Streaming versions of the response jobs.
"""

__version__ = "0.1.0"
