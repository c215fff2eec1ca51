"""plyframe: chess game archives analysed with PySpark.

``schemas`` holds the explicit table schemas; ``functions`` the column functions
(time classes, UTC dates, PGN tags and moves, scores, a SAN applier); ``sources``
the readers, payload parsing, fetching and sinks; ``operators`` the reports;
``plans`` ingest, upsert, the full report and the catalogue of ready-made jobs;
``streaming`` the Structured Streaming jobs.
"""
