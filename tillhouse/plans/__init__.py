"""Definitions of all warehouse tables, from raw landing data to the star schema."""
