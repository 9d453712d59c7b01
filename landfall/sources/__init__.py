"""Read tables and files, list folders, and write input data to a source folder."""
