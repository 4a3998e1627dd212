"""DataFrame operators: pairs, text vectors, graph structure, similarity joins,
clustering, models and metrics."""
