"""DataFrame-to-DataFrame building blocks: lookups, dedup, ordering, graphs, PageRank, k-means, batch stores."""
