"""Jobs composed from the operators, and runs of every query over a folder of tables."""
