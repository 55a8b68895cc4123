"""Column functions: time conversion, display formatting and payload decoding."""
