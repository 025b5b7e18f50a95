"""Generic DataFrame operators, independent of the drug catalogue."""
