"""The level dashboard: difficulty, item timing, frame rate and players per level and day."""
