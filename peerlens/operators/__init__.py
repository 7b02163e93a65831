"""DataFrame operators: staging models, marts, reports, membership, graph, approximate and quality jobs."""
