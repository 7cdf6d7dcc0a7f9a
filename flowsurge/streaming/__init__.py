"""Incremental report loading from address-list files as they land."""
