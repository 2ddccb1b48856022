"""Load the four feeds into the operational tables. Each file is loaded atomically."""
