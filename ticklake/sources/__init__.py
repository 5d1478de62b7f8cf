"""Readers and writers for the tick, bar and watchlist tables."""
