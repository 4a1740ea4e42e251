"""tablesmith: prepare, profile, chart and forecast tabular data with Spark.

Every public function takes and returns Spark DataFrames, so edits compose
with ``DataFrame.transform`` and run as distributed Spark jobs:

* ``tablesmith.sources``    load CSV text (files or line tables) and GeoJSON gazetteers
* ``tablesmith.functions``  column expressions: number and date parsing, similarity scores
* ``tablesmith.operators``  cleaning, filtering, ordering, aggregation, profiling,
                            name matching, chart tables, map tables and forecasting
* ``tablesmith.plans``      end-to-end jobs over the working tables
* ``tablesmith.streaming``  incremental versions of the jobs that must keep up with arrivals
"""

__version__ = "0.1.0"
