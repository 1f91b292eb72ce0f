"""tunestar: a Spark-native warehouse and analytics library for music-streaming activity.

It loads raw JSON listening logs and a JSON song catalog into typed staging
tables, builds a star schema (a song-play fact with listener, song, artist and
time dimensions), checks keys and required columns, and answers listening
reports, activity metrics, data-quality checks, streaming jobs and a few
learned models, all as DataFrame / Spark SQL plans.
"""

__all__ = ["session", "schemas"]
