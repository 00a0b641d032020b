"""Readers and writers: archive labels, text tables, CSV products, models."""
