"""Output writers for plain and sorted tables, dated snapshots, updatable tables and workbooks."""
