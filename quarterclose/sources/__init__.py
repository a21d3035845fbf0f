"""Input readers for landing tables and the ZIP, CSV and XLSX files that some of them contain."""
