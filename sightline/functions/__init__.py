"""Column expressions: payload parsing, field rendering, time keys and result lines."""
