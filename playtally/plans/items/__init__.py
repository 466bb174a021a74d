"""Virtual item reports: classification, usage and in-game economy flows."""
