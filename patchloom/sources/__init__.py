"""Readers and writers: input tables, raw downloads, landed JSON, CSV and stored tables."""
