"""tagwise: hashtag topics and video recommendations as Spark jobs.

The package turns a corpus of short social posts into hashtag topics, widens
each topic into a lexicon of co-occurring words, scores every user against
those topics, matches their keywords to a video catalog, and follows the words
seen around each hashtag in time windows over a stream of statuses.

Layout:

* ``sources``   readers and writers with declared schemas (Parquet, CSV, text,
  JSON payloads).
* ``functions`` column expressions (text cleaning, hashtag and token
  extraction, seeded uniforms) that stay inside Spark's generated code.
* ``operators`` DataFrame-to-DataFrame steps: word resources, lexicon,
  profiles, catalog search, corpus encoding and the topic-model sampler.
* ``plans``     end-to-end jobs over a folder of input tables.
* ``streaming`` Structured Streaming jobs over the raw status stream.
"""

__version__ = "0.1.0"
