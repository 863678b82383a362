"""Readers and writers: input tables, the search archive, snapshots, exports."""
