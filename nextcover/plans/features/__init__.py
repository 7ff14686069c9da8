"""Point-in-time features, labels and training examples."""
