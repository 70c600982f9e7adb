"""edgeframe: graph analytics on Spark DataFrames.

Weighted PageRank, seeded maximal independent sets, ring leaders and
consensus decisions, expressed as DataFrame plans so that Catalyst and
adaptive execution choose the physical strategy.

Subpackages:
    sources    readers and writers for edge tables and edge-list text
    functions  column expressions shared by the operators (parsing, hashing)
    operators  graph, PageRank, MIS, agreement, sketch and skew operators
    plans      jobs and reports over the landed tables, one function per query
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
