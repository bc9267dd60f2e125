"""Column expressions and rule constants shared by every operator."""
