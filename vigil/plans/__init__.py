"""Jobs over a data folder: each function takes a session and the folder
holding the tables and returns the job's DataFrame."""
