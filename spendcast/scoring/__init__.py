"""Score customers from their features, load the scores into the warehouse, and rank customers by score."""
