"""Readers and decoders that turn landed tables, files and feed responses into typed bars."""
