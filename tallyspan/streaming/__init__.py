"""Structured Streaming jobs that incrementally update the tables of a store.

Each function starts a query and returns it. By default the query processes all available data and stops;
given an ``interval`` such as ``"1 minute"``, it keeps running. Restarting it on the same store
resumes from its checkpoint without data loss or duplicates.
"""
