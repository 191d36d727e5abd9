"""Models trained on reviews and products. Each is either a DataFrame or has a fixed size."""
