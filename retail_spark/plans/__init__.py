"""Entry points: each reads the tables it needs from a table folder and runs
one operator. Every function takes ``(spark, root, **parameters)`` and
returns the result DataFrame without running it; ``retail_spark.jobs``
writes results as tables."""
