"""DataFrame operators: each takes and returns DataFrames, planned by Catalyst."""
