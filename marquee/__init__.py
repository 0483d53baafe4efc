"""marquee: Spark jobs for a film-rental store, its app reviews and its app catalogue.

The package is organised by what the code does:

* ``sources``   -- reading the store's tables, review CSV exports, document and
  database sinks.
* ``functions`` -- column expressions: version parsing, text scrubbing, time parsing.
* ``operators`` -- reusable DataFrame operators: top-k with ties, per-key ordered
  sequences that stay balanced under skewed keys, input row positions, dedupe.
* ``plans``     -- the queries themselves (reports, analytics, validation).
* ``streaming`` -- layered raw -> stage -> master loads and streaming aggregates.

Every query is a function from DataFrames to a lazy DataFrame; nothing runs until the
caller acts on the result.
"""

__all__ = ["session"]
