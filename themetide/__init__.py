"""Theme-code analytics on Spark.

Dated counts of hierarchically coded themes (for example the topics tagged in
parliamentary debate files) are validated, profiled, checked against a
taxonomy of headings, rolled up by day at every level of the code hierarchy,
scored against each series' baseline and summarised into anomaly reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own SQL functions, so Catalyst plans, prunes and pushes down the whole chain.

Packages:

* ``themetide.functions``  column expressions (code parsing, dates, exact z tests)
* ``themetide.sources``    table readers and the raw CSV-line feed parser
* ``themetide.operators``  table-level operators (dedup, validation, rollups,
  baselines, scoring, rankings, profiling, taxonomy checks)
* ``themetide.plans``      whole jobs over a folder of tables, writing outputs
* ``themetide.streaming``  Structured Streaming jobs over landed deliveries
"""

__version__ = "0.1.0"
