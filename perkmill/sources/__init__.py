"""Reading inputs and storing results: schemas, files, stored tables and databases."""
