"""Tables maintained incrementally by Structured Streaming.

Trips can arrive weeks late and must still be counted, so these streams use no watermarks. Spark's
state store holds only aggregates bounded by the date range or the number of stations; larger
state is kept in partitioned tables. Each stream stores its checkpoint alongside its table and
resumes from it with exactly-once semantics.
"""
