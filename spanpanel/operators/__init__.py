"""Generic DataFrame operators for interval data, with no booking-specific logic."""
