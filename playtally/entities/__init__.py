"""Domain entities shared by reports: players, levels, transaction legs, balances and lookups."""
