"""Sinks: columnar serving tables, databases, the topic and the console."""
