"""stopcast: transit travel-time analytics on Spark.

Turns raw vehicle GPS reports and route stop lists into cleaned tables, stop
arrivals, stop-to-stop travel times, per-link statistics, model features, data
quality reports and a travel-time regression forest, as DataFrame operators
(``stopcast.operators``), column functions (``stopcast.functions``), readers
(``stopcast.sources``), batch jobs (``stopcast.plans``) and Structured
Streaming jobs (``stopcast.streaming``).
"""

__version__ = "0.1.0"
