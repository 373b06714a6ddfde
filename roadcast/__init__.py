"""roadcast: corridor traffic-risk analytics on Apache Spark.

The package turns an exported incident history and a stream of weather
readings into per-road history, per-corridor risk scores, alerts and
reporting datasets.  Every operator is a ``DataFrame -> DataFrame`` function
(or a ``Column`` builder) that composes with ``DataFrame.transform`` and runs
entirely on Spark executors.

Sub-packages:

* ``roadcast.functions`` - column expressions (time parsing, road keys,
  keyword rules, score terms, exact rounding, text formatting).
* ``roadcast.sources`` - readers and writers: incident CSV, catalog tables,
  provider responses, landed JSON-lines readings, weather fetching.
* ``roadcast.operators`` - table operators: typing, enrichment, priors,
  road matching, latest readings, risk scoring, data-quality checks,
  reports and text models.
* ``roadcast.streaming`` - Structured Streaming ingest and stateful views.
* ``roadcast.plans`` - whole jobs built from the operators.
"""

from roadcast.session import configure_session

__all__ = ["configure_session"]
