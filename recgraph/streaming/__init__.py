"""Tables maintained incrementally with Structured Streaming.

The collectors can deliver rows months late, so these streams use no watermarks. Each converges to
the result of its batch counterpart, regardless of arrival order, batch boundaries and restarts.

Every ``stream_*`` function takes streaming DataFrames from ``recgraph.sources.readers.read_stream``
and a folder for its table and checkpoint. It processes the available data and returns the table;
if a trigger interval is given, it keeps running instead.
"""
