"""Column functions: dates, text tokens, level grades and XML fields."""
