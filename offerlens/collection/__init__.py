"""Parse text captured from store pages into flat observation records."""
