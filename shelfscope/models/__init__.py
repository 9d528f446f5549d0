"""Price, promotion and stock models, each evaluated on held-out data."""
