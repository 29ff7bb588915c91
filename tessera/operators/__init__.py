"""Reusable DataFrame operators that Spark does not ship as one call.

* keyed merges: first/last write wins per key, insert-if-absent, upsert;
* trailing row-frame sums computed in O(n) from sums of fewer rows, with one sort;
* gaps-and-islands run numbering;
* as-of lookups by union + ``last(ignorenulls)``;
* exact order statistics over a whole column without a global sort task.
"""
