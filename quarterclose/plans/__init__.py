"""Declarative definitions for the quarterly close: chart of accounts, formulas, calendar and report headers."""
