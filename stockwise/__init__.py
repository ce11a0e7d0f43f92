"""stockwise: demand forecasting and stock-depletion analytics on Apache Spark.

The package turns a shipment log, stock counts and a bill of materials into
per-product demand series, features, forecasts, days-of-cover figures and
de-duplicated shortage notices, for a whole catalogue at once.

Layout:
    functions/  column expressions (calendar, text cleaning, metrics)
    sources/    readers and writers of the raw tables and of the model store
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs of the form f(spark, data_dir, ...) -> DataFrame
    streaming/  Structured Streaming jobs
"""

AS_OF_DEFAULT = "2026-01-01 00:00:00"
