"""Declared schemas, table readers, the layered store and the span archive."""
