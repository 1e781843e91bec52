"""Readers and writers for source extracts, branch databases and job-managed tables."""
