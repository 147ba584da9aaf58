"""tessera: batch analytics on Spark.

Three workloads, each a set of composable functions over DataFrames:

* counting records through a lookup table (posts per state via a
  city-to-state map), with the DataFrame API or one SQL statement;
* ranking the nodes of a directed link graph by damped power iteration
  (PageRank), both under adjacency-list rules (every text line is a row) and
  in the textbook form;
* clustering labelled feature vectors read from LIBSVM text with k-means and
  scoring clusterings by the silhouette.

Subpackages:

``sources``    readers and writers (tables, text lines, JSON, LIBSVM, rank text)
``functions``  column expressions used by the operators
``operators``  DataFrame -> DataFrame building blocks
``plans``      whole jobs of the form ``job(spark, tables_dir)``
``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
