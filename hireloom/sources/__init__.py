"""Table I/O for directories, catalog namespaces and the shared scratch space."""
