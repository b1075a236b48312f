"""Readers and writers: project tables, canonical panels, station files, results."""
