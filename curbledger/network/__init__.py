"""Graph and spatial analyses of the street map: connectivity, routing and proximity."""
