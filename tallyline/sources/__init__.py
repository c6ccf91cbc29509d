"""Readers, writers and the committed table store."""
