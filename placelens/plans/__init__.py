"""Named jobs. Each takes a SparkSession and the folder holding the raw tables and returns a
DataFrame; the few that publish tables or files write under the session's shared output folder."""
