"""Batch jobs that combine operators with input, storage and reporting.

Jobs persist their tables in a ``sources.store.VersionedStore``, so they can be interrupted at any point and rerun.
"""
