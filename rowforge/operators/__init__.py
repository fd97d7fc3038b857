"""DataFrame operators: relational building blocks, aggregates, rankings,
graph search, similarity, splits and models."""
