"""lendscope: loan-portfolio and credit-risk analytics on Spark.

The package is organised by layer:

* ``sources``   -- table readers with explicit schemas, null-token handling, sinks.
* ``functions`` -- column expressions (risk fields, bands, ratios, status maps).
* ``operators`` -- DataFrame-to-DataFrame building blocks (de-duplication,
  exact order statistics, cleaning, quality rules, profiling, metrics).
* ``plans``     -- the jobs themselves; each takes ``(spark, base_dir, ...)``
  and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs (snapshot upserts, payment totals).
"""

__version__ = "0.1.0"
