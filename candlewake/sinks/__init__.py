"""Sinks for job output: bar stores, the signal table, documents and reports."""
