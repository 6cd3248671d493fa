"""Storage layer: shared file system access, intermediate results and persisted tables."""
