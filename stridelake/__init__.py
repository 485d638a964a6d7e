"""stridelake: wearable and wellness analytics on Spark.

Every job here is a DataFrame -> DataFrame function over whole tables: weekly
summaries and advice for all users at once, coaching contexts and prompts,
model-reply repair and validation, agent features and rewards, and restartable
Structured Streaming ingest of the raw envelope streams.
"""

__version__ = "0.1.0"
