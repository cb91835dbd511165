"""tarmac: flight-operations risk analytics on Spark DataFrames.

Raw flight versions, weather-service responses, a prediction log and
operations-chat turns go in; labelled feature tables, risk scores,
recommended actions, reports, drift and model-quality tables come out.
Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and the same code runs on one laptop or a cluster.
"""

__version__ = "0.1.0"
