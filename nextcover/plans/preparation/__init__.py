"""Data cleaning for clients, policies and purchases."""
