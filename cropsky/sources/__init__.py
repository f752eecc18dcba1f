"""Readers and writers for input tables, landing files, exports and stored tables."""
