"""Readers and writers for tables, CSV deliveries, sorted exports and versioned tables."""
