"""Jobs: each reads its input tables from a folder, runs on Spark and returns a DataFrame.

Every job function takes ``(spark, data_dir)`` plus keyword parameters with defaults;
``data_dir`` holds one Parquet table per input (``policy_raw``, ``policy_extracts``,
``telemetry_raw``, ``telemetry_messages``). Jobs that write layer tables write them under
a fresh folder inside the session's shared folder and return what they stored.
"""
