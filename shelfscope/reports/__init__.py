"""Price, promotion and availability reports. Each takes a `StarSchema` and returns a DataFrame."""
