"""tidemark: change capture from keyless full snapshots, on Spark.

A source delivers the whole state of a dataset once a day, with no row id and
no snapshot date.  tidemark normalises each delivery, gives every row a content
identity, gates the delivery on declarative quality rules, infers which rows
appeared, vanished or were corrected, and keeps a current table plus an
append-only history (SCD type 4) with time travel, audit and analytics.

Everything is expressed as DataFrame transforms so Catalyst plans the work; the
only driver-side logic is the per-file load plan, whose size is the number of
delivered files, never the number of rows.
"""

from tidemark.spec import FeedSpec, MOVEMENTS

__all__ = ["FeedSpec", "MOVEMENTS"]
