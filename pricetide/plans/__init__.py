"""End-to-end runs that read raw tables, store every layer and publish feeds."""
