"""Transitions, association rules and similar clients."""
