"""Readers for landed tables, legacy text logs, raw feed bytes and stored responses."""
