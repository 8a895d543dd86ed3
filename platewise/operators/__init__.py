"""DataFrame-to-DataFrame operators: cleaning, insights, recommendation,
questions, graph, events and models."""
