"""clickguard: click-fraud analytics on Apache Spark.

Ad servers emit one *display* per shown ad and one *click* per click. This
package finds fraudulent traffic in those events and provides the offline
analysis used to tune the rules:

* ``functions``  -- column expressions (event time, alert ids, alert text, payload decoding)
* ``sources``    -- readers and writers: archived tables, stream records, dump files, alert sinks
* ``operators``  -- DataFrame -> DataFrame operators: expiring counters, detectors,
  display/click attribution, profiling, windows
* ``streaming``  -- the same detectors on live streams, alerting at once or once final
* ``plans``      -- named jobs that read a folder of tables and return a result DataFrame

Every operator is plain Spark DataFrame code; only ``llm``, which prepares
training text, runs Python on executors.
"""

__version__ = "0.1.0"
