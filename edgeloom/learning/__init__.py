"""Models trained on the graph. ``train_*`` functions save Parquet tables for use in scoring."""
