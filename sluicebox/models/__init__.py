"""Statistical models fitted by aggregation. Each fitted model is a small, persistable DataFrame."""
