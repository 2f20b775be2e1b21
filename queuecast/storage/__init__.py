"""Storage for data that must survive executor loss or persist across runs."""
