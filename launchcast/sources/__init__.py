"""Readers and writers: stored tables, CSV stages, chart responses and model bundles."""
