"""DataFrame operators: layers, rollups, serving queries, profiling and features."""
