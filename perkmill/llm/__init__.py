"""Text corpus preparation for LLM training. No other part of the library depends on it."""
