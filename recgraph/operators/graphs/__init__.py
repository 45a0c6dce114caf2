"""Graph algorithms implemented with joins and aggregations.

A graph is an edge table with columns ``src``, ``dst`` and, where needed, ``weight``. Node
attributes are keyed by ``node``. A node's full adjacency list is never collected: messages to
high-degree nodes are combined map-side, and skewed joins are split as in any ``lookup``. Every
iterative algorithm truncates its lineage by materializing a table in the shared directory.
"""
