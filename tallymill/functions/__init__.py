"""Column expressions for UTC timestamps, exact arithmetic, strict JSON parsing and pricing."""
