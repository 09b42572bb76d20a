"""Export layouts for loading the graph into key-value, relational, document and graph stores."""
