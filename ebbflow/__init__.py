"""ebbflow: event-log analytics on Spark.

Traffic metrics, rolling and windowed aggregates, late-data handling, sensor
alerts, event-sequence patterns, fraud checks, order monitoring and payment
reconciliation, expressed as DataFrame operators that run as Spark jobs.
"""

__version__ = "0.1.0"
