"""Models that predict how much an estimate will still change."""
