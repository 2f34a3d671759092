"""skytrace: aircraft position analytics on Apache Spark.

The package turns landed poll snapshots and broker messages into typed,
enriched observations, keeps the raw, staging and aggregate layers up to date
(in batch or with Structured Streaming), answers the dashboard and notebook
queries over those layers, profiles the data, derives model features, and
trains and applies the speed, clustering and anomaly models.

Layout:

- ``functions``: column expressions (unit conversion, bands, regions, rounding).
- ``sources``: readers and decoders for messages, snapshots and stored tables, and sinks.
- ``operators``: DataFrame-in, DataFrame-out operators (layers, rollups, serving,
  profiling, features).
- ``models``: training, scoring, model store and registry.
- ``streaming``: the restart-safe ingest stream and stream scoring.
- ``plans``: ready-to-run jobs that read a folder of tables and call the operators.
"""

__version__ = "0.1.0"
