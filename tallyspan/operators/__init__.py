"""Operators: DataFrame transformations that can be chained with ``DataFrame.transform``.

They share three input schemas:

* *documents* have ``text`` and, for per-document operations, a unique ``doc_id``;
* *records* have a ``label`` and, for operations that need ids, a ``record_id``;
* *points* have a unique ``id`` and a vector ``v`` of finite doubles, with the same dimension in every row.
  ``points.to_points`` converts any table to this schema.

The ``by`` argument lists grouping columns. Groups are processed independently, and a null key forms its own group.
Ties are always broken by the smallest id or label.
"""
