"""Audience size, retention and segmentation reports for each game."""
