"""The sales dashboard's eight sheets, filters and precomputed aggregates."""
