"""Column expressions that use only built-in functions and return null instead of raising."""
