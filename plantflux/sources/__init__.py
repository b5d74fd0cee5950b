"""Sources: the input tables, workbook cells, response pages, progress logs and tag maps."""
