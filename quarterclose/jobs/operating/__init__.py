"""The simple operating report and the consistency audit that validates its input."""
