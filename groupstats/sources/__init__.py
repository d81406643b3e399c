"""Reading the study's tables and writing its result files."""
