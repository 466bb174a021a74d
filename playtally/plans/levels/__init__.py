"""Level design reports over the full history: difficulty, progression and gameplay statistics."""
