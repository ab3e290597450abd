"""harrow: ratings, feature-table and scoring jobs written as Spark DataFrame plans.

Subpackages:

- ``sources``: readers and writers (CSV lines, JSON instances, TFRecords, text shards).
- ``functions``: column-level helpers (quote-aware splitting, seeded split hash,
  CRC32C and ``Example`` encoding used inside Arrow batches).
- ``operators``: DataFrame-to-DataFrame operators (sparse rows, vocabularies,
  scaling, splits, top-k, sketches).
- ``models``: fitted models (factorisation, wide-and-deep regression, tuning).
- ``plans``: end-to-end jobs that chain the operators and write their outputs.
- ``streaming``: Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
