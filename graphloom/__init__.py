"""graphloom: graph data preparation and attention-based node classification on Spark.

Nodes, edges, samples, model parameters, gradients and predictions are all
DataFrames, so no single machine ever holds the whole graph.  The package is
organised as

* ``sources``    - typed readers for the raw node, edge and training-log tables
* ``functions``  - column expressions (hash-derived draws, array maths)
* ``operators``  - relational building blocks (ingest, graph prep, batching,
                   sampling, graph analytics, checkpoints, step logs)
* ``plans``      - multi-stage plans: the attention layer, full-graph
                   inference, gradients and training loops
* ``streaming``  - Structured Streaming versions of the ingest and log jobs
* ``jobs``       - ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
