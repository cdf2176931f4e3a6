"""Graph analytics: song co-occurrence, song transitions and artist entity resolution."""
