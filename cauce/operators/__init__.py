"""Generic DataFrame -> DataFrame operators, independent of the water-services
rules. Each takes its keys, columns and rules as arguments."""
