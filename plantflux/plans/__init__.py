"""Jobs over a folder of input tables: reports, lookups and the plant exports."""
