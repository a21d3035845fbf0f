"""Shared test utilities: input builders, brute-force reference implementations and result comparisons."""
