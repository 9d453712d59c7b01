"""File access that the DataFrame readers and writers do not cover."""
