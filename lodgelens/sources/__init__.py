"""Readers with declared schemas. None of them runs a schema-inference pass."""
