"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators select only the columns they need, so extra input columns cannot cause name collisions.
Operators that evaluate documents return a fixed schema; filters preserve the input schema.
"""
