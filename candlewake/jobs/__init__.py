"""Batch jobs: backfill, update, publish, SQL views and store maintenance."""
