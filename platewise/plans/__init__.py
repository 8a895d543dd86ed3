"""Query plans over a data folder: read the tables, run the operators, write reports."""
