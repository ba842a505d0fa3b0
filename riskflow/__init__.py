"""riskflow: Spark jobs for auto-insurance policies and vehicle telemetry.

The library turns raw policy records and raw vehicle readings into cleaned layers,
generated claim and fleet tables, a type-2 star schema and a per-device risk rollup.
Every step is a DataFrame transform built from Spark built-ins; only the functions in
``riskflow.plans``, ``riskflow.sources`` and ``riskflow.streaming`` touch storage.
"""

__version__ = "0.1.0"
