"""Item balance and revenue reports built from daily account snapshots."""
