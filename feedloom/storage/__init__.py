"""Storage layer: shared directories, catalog tables and their file layout."""
