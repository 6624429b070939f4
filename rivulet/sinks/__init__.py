"""Sinks: files, message queues, JDBC upserts, key-value hashes and search indexes.

Each sink is split into a DataFrame transform that builds exactly what is
written (testable without the external system) and a thin writer.
"""
