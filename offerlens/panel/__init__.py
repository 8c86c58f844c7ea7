"""Address panel maintenance: downsampling and duplicate location detection."""
