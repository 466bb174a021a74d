"""Blacklist candidates: bots, unexplained balance changes and accounts linked to cheaters."""
