"""Batch jobs for the retail chain: warehouse and mart loads, restores and branch maintenance."""
