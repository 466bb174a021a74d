"""Session analytics: player behaviour, play time and concurrency."""
