"""terrace: residential property sale analytics on Spark.

The library turns published property sale records into a cleaned sale
relation, a stored fact table, gap-filled yearly street prices and their
trends, new-build premiums, postcode coverage reports, area comparisons,
change-file merges and data-quality checks.  Every step is a function from
DataFrames to DataFrames built from Spark's own operators, so Catalyst
plans, prunes and pushes down the whole chain and the work spreads over the
cluster.

Layout:

- ``terrace.schema``: declared schemas and the published code lists.
- ``terrace.functions``: column expressions (decoders, bands, postcode
  parts, medians, rounding).
- ``terrace.sources``: table readers, the CSV feed parser and the stored
  table sinks.
- ``terrace.operators``: reusable relational steps (cleaning, aggregates,
  series, changes, geography).
- ``terrace.plans``: the marts, analyses and data checks.
- ``terrace.streaming``: continuous versions of the change and feed loads.
- ``terrace.jobs``: one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
