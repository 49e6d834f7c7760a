"""Storage layer: input tables, CSV exports, warehouse tables and scratch space."""
