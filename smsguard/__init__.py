"""smsguard: a Spark-native SMS spam classifier and its data jobs.

The library reads labelled messages (from Parquet tables or raw CSV upload
lines), drops malformed records, splits them reproducibly, turns text into
hashed term counts, fits and persists a three-stage Spark ML pipeline
(tokenizer, hashed term counts, logistic regression), scores labelled and
unlabelled tables, and evaluates deployed scorers from their verdict logs.

Everything is expressed with DataFrames and stock Spark ML stages so that
the work runs on executors and saved models load in any Spark program,
Python or JVM.
"""

__version__ = "0.1.0"
