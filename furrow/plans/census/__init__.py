"""Import, clean and profile the farm census."""
