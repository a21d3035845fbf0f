"""Jobs that load and join the operator registry and find related entries."""
