"""Lazy query plans that normalize nested bulletins into flat tables and join them to build the report."""
