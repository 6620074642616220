"""lunchlens: rating and menu-text analytics for a lunch bot, built on Spark DataFrames.

Layers:

* ``sources``   - table schemas, readers, the append-only history tables and JDBC extraction.
* ``functions`` - ``Column -> Column`` building blocks (dates, shares, text cleaning, rules).
* ``operators`` - ``DataFrame -> DataFrame`` steps (validation, latest version, statistics,
  tokens, word counts, joins).
* ``plans``     - whole jobs that read the stored tables and return or store results.
* ``streaming`` - the same jobs kept current with Structured Streaming.
"""

__version__ = "0.1.0"
