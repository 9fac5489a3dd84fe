"""Jobs over named tables: each function takes a session and the folder that
holds the tables, and returns the job's result as a lazy DataFrame."""
