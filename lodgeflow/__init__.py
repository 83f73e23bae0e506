"""lodgeflow: a Spark warehouse for monthly short-term-rental listings and census data.

The package turns drifting monthly listing CSV exports and regional census tables into
bronze, silver and gold tables, keeps type-2 history for hosts, locations, property
types and room types, and answers pricing, occupancy and revenue questions over them.
Every step is a DataFrame function, so Catalyst plans and Spark executes the work.

Subpackages:

* ``functions``: column expressions (parsing, keys, rounding) and declared schemas.
* ``sources``: readers and writers: the landing listing, listing CSV files, census
  and lookup tables, versioned table folders.
* ``operators``: reusable relational building blocks: type-2 history merges,
  point-in-time joins, KPI aggregation, ranking, lookups, sketches, graph components.
* ``plans``: the warehouse models, marts, analyses and audits built from operators.
* ``streaming``: Structured Streaming jobs for incremental loads and live aggregates.
"""

__version__ = "0.1.0"
