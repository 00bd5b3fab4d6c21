"""Named jobs, one module per business area.  Each job takes a SparkSession
and the folder holding the input tables, and returns a DataFrame."""
