"""Turn batches of records with differing schemas into clean, traceable, partitioned tables.

``functions``, ``operators``, ``profiling`` and ``sources`` are schema-agnostic. ``plans`` and
``streaming`` compose them into jobs for a housing-resale data lake, and ``queries`` runs those jobs
over a directory of Parquet tables.
"""
