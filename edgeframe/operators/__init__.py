"""DataFrame operators: graph preparation, PageRank, MIS, agreement and sketches."""
