"""flowvigil: anomaly detection over network flow records on Apache Spark.

The package loads flow exports and CSV uploads, cleans them, builds per-source
five-minute window features, flags heavy hitters, scores every flow with a
distributed Isolation Forest, evaluates detector runs against labels and
publishes alerts and feature tables to files or a JDBC database.  Every
operator is a function from DataFrames to DataFrames so that Catalyst plans
the whole chain.
"""

__version__ = "0.1.0"
