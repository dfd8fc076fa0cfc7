"""Raw inputs of the catalogue: id listings, API responses, departments, fetching and table sinks."""
