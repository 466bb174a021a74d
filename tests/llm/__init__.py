"""Tests for the corpus operators. All texts, chats, pages and insults are synthetic."""
