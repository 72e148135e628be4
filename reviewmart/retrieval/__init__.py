"""User and item embedding training, vector search for recommendations, and evaluation."""
