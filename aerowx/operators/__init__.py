"""Generic DataFrame operators that take column names as arguments and know nothing about flights."""
