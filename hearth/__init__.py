"""hearth: regional housing-market analytics on Apache Spark.

The package turns raw housing releases (wide monthly home-value and rent
files, a wide census population file and macro series kept in their JSON
observation envelope) into a validated star schema, profiles and checks
them, derives growth and lag features, backtests a boosted-tree change
model against naive baselines and forecasts every series month by month.

Everything is expressed with DataFrames, Spark SQL and MLlib so that the
work scales with the number of regions and series:

* ``hearth.sources``   readers for the raw files and the parquet warehouse
* ``hearth.functions`` column expressions (dates, numbers, names)
* ``hearth.operators`` reusable DataFrame -> DataFrame building blocks
* ``hearth.plans``     the named jobs, each a function of (spark, data_dir)
* ``hearth.streaming`` restartable Structured Streaming versions of a few jobs
"""

__version__ = "0.3.0"
