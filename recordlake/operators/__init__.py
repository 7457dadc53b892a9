"""Schema-agnostic DataFrame operators.

All operators use exact string comparison and null-safe key equality. No operator requires an entire
group in a single task unless the group is known to be small: see `recordlake.operators.groups`.
"""
