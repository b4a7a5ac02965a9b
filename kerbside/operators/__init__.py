"""Generic DataFrame operators for points, timestamps and keys, with no taxi-specific logic."""
