"""Native column expressions for text, time, log fields and JSON bodies."""
