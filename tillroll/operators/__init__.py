"""DataFrame operators: cleaning, audit, features, reports, exploration, scaling,
clustering, cluster scores and segment naming."""
