"""tierwell: a metadata-driven, layered data warehouse on Apache Spark.

Raw change records are reduced to the latest row per key and upserted into
bronze tables; bronze parents are split into silver dimensions and facts as a
column-mapping table says. On top of the layers sit SQL, profiling, retrieval
and conversation-log jobs. Everything is expressed with the DataFrame and SQL
APIs so that Catalyst and AQE plan it.
"""

__version__ = "0.1.0"
