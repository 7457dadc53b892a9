"""Automatic data profiling for any table, returned as a set of small result tables.

Most single-column statistics are derived from value counts computed in one pass: see
`recordlake.profiling.counts`. `recordlake.profiling.report` assembles the full profile.
"""
