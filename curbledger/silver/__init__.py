"""Silver layer: daily closures, the street map, and businesses matched to street segments."""
