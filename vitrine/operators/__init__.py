"""Table operators: reshaping, nested flattening, calendars, graph grouping and sketches."""
