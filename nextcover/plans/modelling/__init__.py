"""Ranker training, backtesting and tuning; client segmentation and product embeddings."""
