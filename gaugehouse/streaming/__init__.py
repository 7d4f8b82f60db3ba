"""Structured Streaming versions of the jobs, for tables that cannot wait for the nightly batch.

Corrections can arrive arbitrarily late, so these streams use no watermarks and drop no late data.
State that grows with the readings is therefore kept in date-partitioned tables rather than in an
unbounded state store. Each micro-batch reads and rewrites only the affected partitions.
"""
