"""Write and maintain output tables. Jobs in this package never delete files."""
