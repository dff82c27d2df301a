"""tillroll: a retail sales warehouse and forecasting study on Apache Spark."""
