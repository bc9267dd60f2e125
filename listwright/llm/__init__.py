"""Preparing training text: mixing, filtering, deduplicating and scoring documents."""
