"""Declared schemas, typed readers and table sinks."""
