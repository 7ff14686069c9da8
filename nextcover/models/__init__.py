"""Trainable models: rankers, classifiers, latent factor models, component analysis and segmentation."""
