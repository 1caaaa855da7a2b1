"""Readers for landed raw files, the lookup seed and the work lists."""
