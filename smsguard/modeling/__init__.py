"""Building, persisting, loading and scoring the three-stage text classifier.

A classifier is a stock Spark ML ``PipelineModel``: a ``Tokenizer``, hashed
term counts over 3000 buckets, and a binary ``LogisticRegressionModel``.
Only stock JVM stages are used so that any Spark program, Python or JVM,
can load a saved model.
"""
