"""Read input tables, write results and publish them to the catalog."""
