"""Road-edit analytics on Spark.

Reads the landed change log of a collaborative map (node, way and relation
versions), places every version on the map, flags the versions on which a
watched road tag changed, and builds contributor, day and town reports.  A
second family of jobs answers map requests over current road features:
roads in a box with speed, lane or lighting attributes, crossings, street
lamp coverage and town extents.

Everything runs as DataFrame plans; geometry is kept as plain columns
(``struct<x,y>`` points, arrays of them for lines, nested arrays for
polygons) and evaluated with built-in higher-order functions.
"""

__all__ = ["session", "schemas"]
