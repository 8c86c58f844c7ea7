"""Historical data: trends, price periods and incrementally maintained tables."""
