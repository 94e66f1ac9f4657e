"""Storage layer: the shared workspace, versioned tables, file exports and the run journal."""
