"""Readers for exports, feeds and databases, and storage for job outputs."""
