"""Storage I/O: input tables, landing files, warehouse tables and scratch space."""
