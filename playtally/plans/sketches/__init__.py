"""Approximate metrics from mergeable sketches, which avoid shuffling every account."""
