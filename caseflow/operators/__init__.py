"""Generic DataFrame operators: numbering, first-row selection, matching and checks."""
