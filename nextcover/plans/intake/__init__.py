"""Ingestion of exports, feeds and database tables, and the pipeline from raw files to the purchase log."""
