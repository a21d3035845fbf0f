"""Jobs that process quarters refiled by operators."""
