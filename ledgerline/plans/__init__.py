"""Jobs: compute-then-write units over a warehouse, and the named queries."""
