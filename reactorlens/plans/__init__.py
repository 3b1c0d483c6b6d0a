"""Jobs: each takes a session and the folder of plant tables, and returns a DataFrame."""
