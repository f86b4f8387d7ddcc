"""Readers and writers: stored tables, raw dump lines, file listings, results."""
