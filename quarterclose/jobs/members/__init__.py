"""Clean and profile plan member sheets."""
