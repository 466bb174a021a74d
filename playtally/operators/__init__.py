"""Domain-independent DataFrame operators that stay parallel under key skew.

The shared guest login alone can account for a third of all rows, so these operators avoid sending
all rows of a hot key to one task or self-joining them.
"""
