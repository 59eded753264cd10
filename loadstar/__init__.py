"""loadstar: config-driven table loading, schema-drift control, run auditing and
schema search, built on Spark DataFrames.

Subpackages:

* ``sources``   - landed CSV files, relational sources and their catalogs.
* ``functions`` - column expressions (CSV field splitting, key parsing, hashing).
* ``operators`` - DataFrame-to-DataFrame operators (merge, drift, audit, vectors).
* ``sinks``     - the versioned table store and the relational upsert sink.
* ``plans``     - the load runner and the named jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the audit, catalog and feed jobs.
"""

__version__ = "0.1.0"
