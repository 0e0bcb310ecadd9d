"""End-to-end jobs: read the tables of a data folder, transform, return or write results."""
