"""Table operators: cleaning, roll-ups, splits, encoding, models, distances, metrics and policies."""
