"""topicgrid: what people post about, and where, as Spark jobs.

Geotagged posts become points with weighted keywords; points are summed into
a grid of map tiles in one pass; stored grids answer any number of
bounding-box queries with the leading keyword and a ranked keyword list.

Sub-packages:
  functions  column expressions (rounding, parsing, topic builders)
  operators  DataFrame -> DataFrame building blocks (grid, area, tweets, ...)
  sources    readers and writers (points JSON, grid store, synthetic points)
  streaming  Structured Streaming jobs (collection, live grids, dedupe)
  plans      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
