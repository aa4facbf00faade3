"""Models trained on reviews and purchases. Each is evaluated on held-out data."""
