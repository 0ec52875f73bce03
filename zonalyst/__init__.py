"""zonalyst: climate, crop and food-security analytics as Spark DataFrame jobs.

The package turns landed weather, CO2, crop and indicator data into cleaned
station series, monthly and yearly roll-ups, trend tests, anomaly and
extreme-weather indices, vulnerability scores and model-training tables.

Layout:

* ``sources``   - readers, writers and parsers for landed payloads and text.
* ``functions`` - column expressions (tail probabilities, class ladders,
  name normalisation) used inside the operators.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - whole jobs (processing, analysis, dataset builds) and one
  function per named query taking ``(spark, tables_dir)``.
* ``streaming`` - restartable Structured Streaming ingest and roll-ups.
"""

__version__ = "0.1.0"
