"""quarry: retail, listening-log, fleet, keyed-store, matrix and feed analytics on Spark.

Operators are plain functions from DataFrames to DataFrames (``quarry.operators``), fed by
readers and parsers (``quarry.sources``) and column helpers (``quarry.functions``).
``quarry.plans`` holds the ready-made jobs that read a folder of tables and run one analysis;
``quarry.streaming`` holds the Structured Streaming forms.
"""
