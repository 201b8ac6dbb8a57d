"""Query plans over the catalog tables: the clean view, dashboard panels and reports."""
