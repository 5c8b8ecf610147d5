"""terrasum: elevation summaries under building footprints, published as vector tiles.

The library reads building footprints (GeoJSON text, plain or zipped) and gzipped
elevation tiles, joins them through spatial grids, summarises the terrain under
every footprint, and writes the results as Web Mercator vector tiles.  Every step is
a function from DataFrames to a DataFrame; the heavy lifting is Spark SQL.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
