"""Generic DataFrame transformations that do not depend on the trip schema."""
