"""Storage and publishing of output and intermediate tables."""
