"""canvass: a Spark-native lead-generation engine.

It tiles a region with hexagonal cells, plans and records nearby searches
per cell and business type, loads the JSON replies incrementally, stages and
deduplicates the place documents, ranks callable leads, builds area and
coverage marts, checks data quality at every layer and exports a call list.

Every operator takes and returns Spark DataFrames, so the same code runs on
a laptop and on a large cluster.
"""

__version__ = "0.1.0"
