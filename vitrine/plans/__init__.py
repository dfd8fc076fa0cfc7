"""Named jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw tables as
``<name>.parquet`` and returns a ``DataFrame``.  They compose the library's
sources, operators and checks; nothing is collected to the driver.
"""
