"""Generic DataFrame operators, independent of the rates and billing logic."""
