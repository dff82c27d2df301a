"""Readers and writers of the files around the warehouse: landed sales files,
the holiday file, the raw export and its chunk files, and the input tables."""
