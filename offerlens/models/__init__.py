"""Statistical models of prices, delivery times, rival behaviour and conversion."""
