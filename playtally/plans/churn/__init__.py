"""Seven-day churn analysis by player, level and preceding gameplay."""
